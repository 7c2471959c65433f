"""Tests for intermediate result storage and concurrent step execution."""

from types import SimpleNamespace

import pytest

from submart.plans.listings import transactions_ordered_listing
from submart.runtime import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    disposable_steps,
    materialize,
    get_shared_folder,
)
from tests.sources import local_path


def test_materialize_writes_to_configured_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert local_path(file).is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)


def test_disposable_steps_delete_only_their_own_files(spark):
    df = spark.range(3, numPartitions=1)
    before_df = materialize(df)
    with disposable_steps(spark):
        (temp_file,) = run_concurrently(
            spark, lambda: local_path(*materialize(df).inputFiles())
        )
        assert temp_file.exists()
    after_df = materialize(df)
    assert not temp_file.exists()
    assert before_df.count() == after_df.count() == 3


def test_ordered_listing_cleans_up_intermediate_files(spark, small_source, target):
    shared_folder = local_path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = {*shared_folder.glob("*"), *shared_folder.glob("*/rdd-*")}
    transactions_ordered_listing(spark, small_source, target)
    assert {*shared_folder.glob("*"), *shared_folder.glob("*/rdd-*")} == paths_before


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
