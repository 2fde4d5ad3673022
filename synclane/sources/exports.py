"""Input tables exported as CSV.

Exports hold line breaks within quoted values, so a file is read from its
start by one task; tables of many files are read side by side. Each table is
stored once as Parquet together with its row order, and every job then reads
the stored copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from synclane.functions.standardize import to_key
from synclane.sources.sinks import stage
from synclane.sources.tables import INPUT_TABLES, ORD, SCHEMAS, SOURCE_TABLES, Inputs, SchemaMismatch, row_position

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    # A quoted empty value is an empty text, and a missing one null.
    "emptyValue": "",
    "nullValue": "\u0000",
    "enforceSchema": "false",
}


# What spreadsheets and data tools write for a missing value.
MISSING_VALUES = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
)


def open_csv_table(spark: SparkSession, path: str, table: str, missing: Sequence[str] = ()) -> DataFrame:
    """One input table over a CSV file or a folder of them, of which only the header is read yet.

    Columns are found by the header's names, in any order, and others are left
    out; a declared column that the header lacks raises ``SchemaMismatch``.
    Values that equal a token of ``missing`` become null. Numbers may be
    written as ``12``, ``12.0`` or ``1.2E1``; numbers and times that can't be
    read become null. Rows keep the order of the files and of the rows in them.
    """
    text = spark.read.options(**CSV_OPTIONS).csv(path)
    absent = [f.name for f in SCHEMAS[table].fields if f.name not in text.columns]
    if absent:
        raise SchemaMismatch(f"{table}: missing columns {absent}")

    def value(field: T.StructField):
        raw = F.col(f"`{field.name}`")
        if missing:
            raw = F.when(~raw.isin(*missing), raw)
        if isinstance(field.dataType, T.LongType):
            raw = to_key(raw)
        elif not isinstance(field.dataType, T.StringType):
            raw = raw.try_cast(field.dataType)
        return raw.alias(field.name)

    position = row_position(F.monotonically_increasing_id()).alias(ORD)
    return text.select(*[value(f) for f in SCHEMAS[table].fields], position)


def read_csv_table(spark: SparkSession, path: str, table: str, missing: Sequence[str] = ()) -> DataFrame:
    """One input table, stored as Parquet; see :func:`open_csv_table`."""
    return stage(open_csv_table(spark, path, table, missing))


def load_csv_inputs(spark: SparkSession, root: str, with_targets: bool = True, missing: Sequence[str] = ()) -> Inputs:
    """The input tables stored as ``<root>/<table>.csv``, each a file or a folder of files.

    A missing file or column stops the load before anything is written.
    """
    tables = INPUT_TABLES if with_targets else SOURCE_TABLES
    opened = [open_csv_table(spark, f"{root.rstrip('/')}/{t}.csv", t, missing) for t in tables]
    return Inputs(*map(stage, opened))
