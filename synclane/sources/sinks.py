"""Writing import batches, change files and reports.

Outputs are CSV directories of part files, as the target's importer reads
them. Empty strings are written as ``""`` and nulls as empty fields, so the
two stay distinct; values are not trimmed. Every write replaces its own output
folder, so a re-run leaves no file from an earlier run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "emptyValue": '""',
    "nullValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Internal tables are read back soon and whole, so they are kept small.
TABLE_OPTIONS = {"compression": "zstd"}


def output_dir(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` on the cluster's shared checkpoint storage.

    The session must name that storage in ``spark.checkpoint.dir``.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return f"{base.rstrip('/')}/synclane/{name}"


def stage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared storage and read it back.

    Steps that read a frame several times (a first-wins rule joins a frame with
    its own aggregate, and rules are chained) then scan the stored columns
    instead of recomputing scans, lookups and comparisons for every read. The
    lineage ends at the stored rows, so a lost executor costs a re-read of them
    rather than a recomputation from the inputs. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = output_dir(spark, f"_staged/{uuid.uuid4().hex}")
    df.write.options(**TABLE_OPTIONS).parquet(path)
    return spark.read.parquet(path)


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays become ';'-joined text, the one non-scalar type in our outputs."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), ";").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, max_rows: int | None = None, partition_by: list[str] | None = None,
              compression: str = "none") -> None:
    """Write ``df`` as headered CSV, replacing ``path``.

    ``max_rows`` bounds the data rows of each file (the importer's upload
    limit). An empty frame still gets one header-only file. ``compression``
    names a codec such as 'gzip', for files that no importer reads.
    """
    writer = csv_ready(df).write.mode("overwrite").options(**CSV_OPTIONS, partitionOverwriteMode="static", compression=compression)
    if max_rows:
        writer = writer.option("maxRecordsPerFile", int(max_rows))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of ``write_csv`` back; a quoted line break stays in its field."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)


def written_schema(df: DataFrame) -> T.StructType:
    return csv_ready(df).schema


def write_table(df: DataFrame, path: str) -> None:
    """Write an internal table as Parquet, replacing ``path``."""
    df.write.mode("overwrite").options(**TABLE_OPTIONS).parquet(path)


def file_row_counts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Data rows per written CSV file, header-only files included with 0.

    Files are listed from a line read (every file has its header line); rows
    are counted from a CSV read, so quoted line breaks do not miscount.
    """
    files = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name")).distinct()
    rows = (
        read_csv(spark, path, schema).select(F.col("_metadata.file_name").alias("file_name"))
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("file_rows"))
    )
    return files.join(rows, "file_name", "left").select(
        "file_name", F.coalesce("file_rows", F.lit(0)).cast("bigint").alias("file_rows"))
