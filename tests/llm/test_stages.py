"""Tests for resuming pipeline stages after a failure and recomputing them when the source changes."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from submart.llm.frames import stored
from submart.llm.stages import run_stages
from submart.llm.tables import read_table, version_of
from tests.comparing import assert_rows
from tests.sources import local_path


class Pipeline:
    """Filters to even IDs, then adds 100. Records which stages ran and can inject a failure into the second stage's write."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.source = str(base_dir / "source")
        self.work = base_dir / "work"
        self.ran, self.intermediate_files = [], []

    def deliver(self, start: int, end: int) -> None:
        self.spark.range(start, end, numPartitions=1).write.mode("append").parquet(
            f"{self.source}/documents.parquet"
        )

    def run(self, failing: bool = False):
        def filter_even_ids(spark, docs, source):
            self.ran.append("even")
            even_df = stored(docs.filter("id % 2 = 0"))
            self.intermediate_files += map(local_path, even_df.inputFiles())
            return even_df

        def shift_ids(spark, docs, source):
            self.ran.append("shift")
            should_fail = lit(failing) & (col("id") == 2)
            return docs.withColumn(
                "id",
                when(should_fail, raise_error("stopped")).otherwise(col("id") + 100),
            )

        docs, version = (
            read(self.spark, self.source, "documents")
            for read in (read_table, version_of)
        )
        return run_stages(
            [("even", filter_even_ids), ("shift", shift_ids)],
            docs,
            self.source,
            version,
            str(self.work),
        )


@pytest.fixture
def pipeline(spark, tmp_path) -> Pipeline:
    pipeline = Pipeline(spark, tmp_path)
    pipeline.deliver(0, 4)
    return pipeline


def test_failed_run_resumes_after_last_completed_stage(pipeline):
    with pytest.raises(SparkRuntimeException, match="stopped"):
        pipeline.run(failing=True)
    for _ in range(2):
        assert_rows(pipeline.run(), [(100,), (102,)])
    assert pipeline.ran == ["even", "shift", "shift"]


def test_new_file_triggers_recompute_and_only_intermediate_tables_are_removed(pipeline):
    previous_df = pipeline.run()
    pipeline.deliver(4, 6)
    assert_rows(pipeline.run(), [(100,), (102,), (104,)])
    assert_rows(previous_df, [(100,), (102,)])
    assert pipeline.intermediate_files
    assert not any(file.exists() for file in pipeline.intermediate_files)
