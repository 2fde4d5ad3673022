"""Validated loading of the feeds and snapshots, with quarantine tables.

Each loader checks the declared schema (failing on a missing column), reads
the feed's missing-value tokens as null and splits the rows into valid rows
and rejects with a reason. Nothing is collected: both sides stay lazy frames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from synclane.functions import standardize as S
from synclane.operators.reports import column_completeness
from synclane.sources.tables import ORD, read_table

# Cell values an export uses for "no value"; compared exactly.
MISSING_TOKENS = ("NA", "N/A", "NULL", "nan", "None", "")


@dataclass(frozen=True)
class Loaded:
    valid: DataFrame
    rejects: DataFrame


def null_missing_tokens(df: DataFrame) -> DataFrame:
    """Text columns holding a missing-value token become null."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(~F.col(f.name).isin(*MISSING_TOKENS), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _split(df: DataFrame, reason) -> Loaded:
    tagged = df.withColumn("reject_reason", reason)
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = tagged.where(F.col("reject_reason").isNotNull())
    return Loaded(valid, rejects)


def load_source_feed(spark: SparkSession, path: str) -> Loaded:
    """Organisations: a null id, or a parent id equal to its own id, is rejected."""
    df = null_missing_tokens(read_table(spark, path, "org_master"))
    reason = (
        F.when(F.col("external_id").isNull(), F.lit("missing_external_id"))
        .when(F.col("network_id") == F.col("external_id"), F.lit("self_parent"))
    )
    return _split(df, reason)


def source_feed_profile(loaded: Loaded) -> DataFrame:
    """Row and non-null counts per column of the valid organisation rows."""
    return column_completeness(loaded.valid.drop(ORD))


def load_people_feed(spark: SparkSession, path: str) -> Loaded:
    """People's roles: a null person id is rejected."""
    df = null_missing_tokens(read_table(spark, path, "person_roles"))
    reason = F.when(F.col("person_id").isNull(), F.lit("missing_person_id"))
    return _split(df, reason)


# Id-list columns of each snapshot.
SNAPSHOT_LISTS = {
    "crm_facilities": ("facility", ("company_ids",)),
    "crm_companies": ("company", ()),
    "crm_contacts": ("contact", ("facility_ids", "company_ids")),
}


def bad_token_count(list_col) -> F.Column:
    """Tokens of a ';' list that are non-blank yet do not read as a key."""
    tokens = F.coalesce(F.split(list_col, ";"), F.array().cast("array<string>"))
    return F.size(F.filter(tokens, lambda t: (S.strip(t) != "") & S.to_key(t).isNull()))


def snapshot_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per target record: its key and what of it cannot be read.

    ``paths`` maps each snapshot table name to its location; a given path
    that does not exist fails the read.
    """
    parts = []
    for table, (entity, lists) in SNAPSHOT_LISTS.items():
        df = read_table(spark, paths[table], table)
        ext = F.col("external_id")
        bad_tokens = F.lit(0)
        for c in lists:
            bad_tokens = bad_tokens + bad_token_count(F.col(c))
        parts.append(df.select(
            F.lit(entity).alias("entity"),
            "record_id",
            S.to_key(ext).alias("external_key"),
            (F.coalesce(S.strip(ext), F.lit("")) != "").alias("_nonblank"),
            bad_tokens.cast("int").alias("bad_list_tokens"),
        ))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "entity", "record_id", "external_key",
        (F.col("_nonblank") & F.col("external_key").isNull()).alias("bad_external_id"),
        "bad_list_tokens",
    )
