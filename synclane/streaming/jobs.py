"""Incremental versions of three jobs on Structured Streaming.

Feeds are read as file streams in arrival order; each row carries its
position as (file time, file path, row index). State lives in the query's checkpoint, so
a stopped job resumes where it left off: the file source never hands a file
over twice, and every micro-batch write replaces its own batch folder, so a
replayed batch neither loses nor repeats rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.operators import edges as E
from synclane.operators import scope
from synclane.plans import entity as P
from synclane.sources.sinks import output_dir, write_csv
from synclane.sources.tables import ORD, SCHEMAS, check_schema, load_inputs, read_table, row_position, table_path


def stream_table(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a table's Parquet files, with ``_ord`` positions.

    ``path`` may be one file or a folder of part files. The last character is
    written as a one-letter glob class so the stream source accepts a file
    path as well as a folder.
    """
    pattern = path.rstrip("/")
    pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(pattern).withColumn(ORD, row_position())
    return check_schema(stream, SCHEMAS[table], table)


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and output folder of one job over one source folder."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return output_dir(spark, f"{job}/{digest}")


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def role_edges(spark: SparkSession, people_path: str, orgs: DataFrame, out: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Append contact-facility links for streamed roles; return all emitted.

    The organisation side is static and reduced to distinct employer keys, so
    the stream-static inner join emits each role row at most once.
    """
    roles = scope.firm_type_filter(stream_table(spark, people_path, "person_roles", files_per_batch))
    employers = scope.state_allowlist_filter(orgs).select(F.col("external_id").alias("employer_id")).distinct()
    links = roles.join(employers, "employer_id").select(
        F.col("person_id").alias("contact_external_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("contact_name"),
        F.col("employer_id").alias("facility_external_id"),
        F.col("employer_name").alias("facility_name"),
        F.col("title").alias("contact_title"),
        F.lit(E.CONTACT_FACILITY).alias("association_type"),
    )
    _run(links.writeStream.format("parquet").outputMode("append")
         .option("path", f"{out}/links").option("checkpointLocation", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/links")


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def contact_survivorship(spark: SparkSession, people_path: str, out: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep one merged contact per person while role rows stream in.

    Each field's first non-null value by position is a ``min_by`` aggregate in
    the state store; a later row never displaces a known value. Every batch
    appends the persons it changed to a changelog, and the current state is the
    latest changelog row per person.
    """
    roles = scope.firm_type_filter(stream_table(spark, people_path, "person_roles", files_per_batch))

    def first_known(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ORD))).alias(c)

    merged = roles.where(F.col("person_id").isNotNull()).groupBy(F.col("person_id").alias("external_id")).agg(
        first_known("first_name"), first_known("last_name"), first_known("title"), first_known("email"))
    _run(merged.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out}/changelog"))
         .option("checkpointLocation", f"{out}/checkpoint"))
    changelog = spark.read.parquet(f"{out}/changelog")
    latest = changelog.groupBy("external_id").agg(
        F.max_by(F.struct("first_name", "last_name", "title", "email"), "batch_id").alias("_c"))
    return latest.select("external_id", "_c.*")


def facility_sync(spark: SparkSession, orgs_path: str, facilities: DataFrame, out: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Keep the facility plan current while organisations stream in.

    Each micro-batch does the row-local work (projection, match against the
    static snapshot, change detection) and stores the candidates. The
    first-wins labels depend on all rows, so they are applied over the stored
    candidates once the stream is consumed, and the batches are written then.
    """
    orgs = stream_table(spark, orgs_path, "org_master", files_per_batch)

    def stage(batch: DataFrame, batch_id: int) -> None:
        candidates = P.facility_candidates(batch, facilities)
        candidates.write.mode("overwrite").parquet(f"{out}/candidates/batch_id={batch_id}")

    _run(orgs.writeStream.foreachBatch(stage).option("checkpointLocation", f"{out}/checkpoint"))
    candidates = spark.read.parquet(f"{out}/candidates").drop("batch_id")
    plan = P.label_facility_plan(candidates)
    write_table_path = f"{out}/plan"
    plan.write.mode("overwrite").parquet(write_table_path)
    plan = spark.read.parquet(write_table_path)
    write_csv(P.new_batch(plan, "facility"), f"{out}/batches/facility_new")
    write_csv(P.update_batch(plan, "facility"), f"{out}/batches/facility_update")
    return plan


# Jobs over a folder of input tables -------------------------------------------

def streaming_role_edges(spark: SparkSession, root: str) -> DataFrame:
    orgs = load_inputs(spark, root, with_targets=False).orgs
    out = state_dir(spark, "streaming_role_edges", root)
    return role_edges(spark, table_path(root, "person_roles"), orgs, out)


def streaming_contact_survivorship(spark: SparkSession, root: str) -> DataFrame:
    out = state_dir(spark, "streaming_contact_survivorship", root)
    return contact_survivorship(spark, table_path(root, "person_roles"), out)


def streaming_facility_sync(spark: SparkSession, root: str) -> DataFrame:
    facilities = read_table(spark, table_path(root, "crm_facilities"), "crm_facilities")
    out = state_dir(spark, "streaming_facility_sync", root)
    plan = facility_sync(spark, table_path(root, "org_master"), facilities, out)
    return plan.select("external_id", "ccn", "record_id", "action", "reject_reason", "changed_fields")
