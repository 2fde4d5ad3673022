"""Which target record is each source record?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.functions import standardize as S
from synclane.operators.dedupe import hot_key_join, keep_last
from synclane.sources.tables import ORD


def target_lookup(target: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """Target records by external key; of records sharing a key the last wins.

    Returns ``external_key``, ``record_id`` and the requested columns. Records
    whose external id yields no key are left out.
    """
    keyed = (
        target.select(S.to_key(F.col("external_id")).alias("external_key"), "record_id", *cols, ORD)
        .where(F.col("external_key").isNotNull())
    )
    return keep_last(keyed, ["external_key"]).drop(ORD)


def email_lookup(contacts: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """Target contacts by email key; the last record per key wins."""
    keyed = (
        contacts.select(S.email_key(F.col("email")).alias("email_key"), "record_id", *cols, ORD)
        .where(F.col("email_key").isNotNull())
    )
    return keep_last(keyed, ["email_key"]).drop(ORD)


def attach_record_ids(source: DataFrame, target: DataFrame, target_cols: Sequence[str] = (),
                      prefix: str = "t_") -> DataFrame:
    """Left-join source rows to the target lookup on the external id.

    Every source row is kept once (the lookup has one row per key), and the
    requested target columns ride along with a prefix so change detection
    needs no second join.
    """
    lookup = target_lookup(target, target_cols).select(
        F.col("external_key").alias("_key"), "record_id",
        *[F.col(c).alias(prefix + c) for c in target_cols],
    )
    return source.join(lookup, hot_key_join([source["external_id"]], [lookup["_key"]]), "left").drop("_key")


def match_contacts(persons: DataFrame, contacts: DataFrame, target_cols: Sequence[str] = (),
                   prefix: str = "t_") -> DataFrame:
    """External id first, then email key over all target contacts.

    Adds ``record_id`` and ``matched_by`` ('id', 'email' or null) and the target
    columns of the matched record. Blank emails never match. Two people may
    receive the same record.
    """
    by_id = target_lookup(contacts, target_cols).select(
        F.col("external_key").alias("_id_key"), F.col("record_id").alias("_id_rec"),
        *[F.col(c).alias("_id_" + c) for c in target_cols],
    )
    by_email = email_lookup(contacts, target_cols).select(
        F.col("email_key").alias("_mail_key"), F.col("record_id").alias("_mail_rec"),
        *[F.col(c).alias("_mail_" + c) for c in target_cols],
    )
    keyed = persons.withColumn("_email_key", S.email_key(F.col("email")))
    with_id = keyed.join(by_id, keyed["external_id"] == by_id["_id_key"], "left")
    # Only people without an id match go on to the email join. Those of them
    # without an email key are spread out, so blank emails never gather on one key.
    has_mail = F.col("_email_key").isNotNull()
    on = hot_key_join([F.col("_email_key")], [F.col("_mail_key")], has_mail, [F.col("external_id")])

    def matched(rows: DataFrame, found: str, matched_by: str) -> DataFrame:
        record_id = F.col(f"{found}rec")
        return rows.select(
            *persons.columns, record_id.alias("record_id"), F.when(record_id.isNotNull(), F.lit(matched_by)).alias("matched_by"),
            *[F.col(found + c).alias(prefix + c) for c in target_cols])

    has_id = F.col("_id_rec").isNotNull()
    by_mail = with_id.where(~has_id).join(by_email, on, "left")
    return matched(with_id.where(has_id), "_id_", "id").unionByName(matched(by_mail, "_mail_", "email"))
