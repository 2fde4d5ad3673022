"""Tables stored as many part files give the results of one file."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from synclane.plans import jobs
from synclane.sources.tables import ORD, SCHEMAS, table_path, with_row_order
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def split_root(spark, tmp_path_factory):
    """The smallest tables, each as three part files in row order."""
    root = tmp_path_factory.mktemp("split")
    for table in SCHEMAS:
        rows = spark.read.parquet(table_path(data_dir("sf0.001"), table)).withColumn("_at", F.col("_metadata.row_index"))
        third = rows.count() // 3 + 1
        folder = root / f"{table}.parquet"
        folder.mkdir()
        for i, number in enumerate((7, 99_999, 100_000)):
            part = root / f"{table}-{i}"
            (rows.where((F.col("_at") >= i * third) & (F.col("_at") < (i + 1) * third))
             .orderBy("_at").drop("_at").coalesce(1).write.parquet(str(part)))
            (written,) = part.glob("*.parquet")
            shutil.copy(written, folder / f"part-{number:05d}-x.parquet")
    return str(root)


@pytest.mark.parametrize("job", [
    "standardize_phones", "firm_type_filter", "facility_sync_plan", "company_sync_plan", "contact_sync_plan",
    "edge_sync_plan", "transition_review", "priority_union", "import_manifest"])
def test_part_files_give_the_results_of_one_file(spark, split_root, job):
    run = getattr(jobs, job)
    whole = Counter(map(str, run(spark, data_dir("sf0.001")).collect()))
    assert Counter(map(str, run(spark, split_root).collect())) == whole


def test_part_numbers_order_as_numbers(spark, scratch):
    for number in (99_999, 100_000):
        spark.range(number, number + 2).coalesce(1).write.parquet(f"{scratch}/{number}")
        (written,) = Path(f"{scratch}/{number}").glob("*.parquet")
        Path(f"{scratch}/t").mkdir(exist_ok=True)
        shutil.copy(written, f"{scratch}/t/part-{number}-x.parquet")
    rows = with_row_order(spark.read.parquet(f"{scratch}/t")).orderBy(ORD).collect()
    assert [r.id for r in rows] == [99_999, 100_000, 100_000, 100_001]
