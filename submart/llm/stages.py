"""Checkpointed pipeline stages, so that a failed run resumes after its last completed stage.

Each stage attempt writes to its own directory. A commit marker, written last and atomically, identifies the successful
attempt. The marker is keyed by the stage's input version, so a changed input reruns that stage and all downstream ones.
Nothing in the work directory is ever deleted or overwritten.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from submart.llm.frames import SHUFFLE_CLEANUP_CONF
from submart.runtime import changed_settings, disposable_steps
from submart.sinks.files import Folder

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    source: str,
    version: str,
    work_dir: str,
) -> DataFrame:
    """Run the named stages in order, each reading the previous stage's Parquet output from `work_dir`.

    `version` identifies the state of `docs` and of everything else the stages read from `source`. Stages are
    identified by name, so changing a stage's code or settings requires a new name or a new work directory. A stage's
    intermediate tables are deleted from the shared directory as soon as its output is written.
    """
    spark = docs.sparkSession
    checkpoints = Folder(docs.sparkSession, work_dir)
    for name, stage in stages:
        marker_name = f"{name}/from-{version}.json"
        is_finished = bool(checkpoints.matching(marker_name))
        if not is_finished:
            attempt_id = uuid.uuid4().hex
            attempt_dir = checkpoints.path(f"{name}/{attempt_id}")
            with disposable_steps(spark):
                output_df = stage(spark, docs, source)
                with changed_settings(spark, SHUFFLE_CLEANUP_CONF):
                    output_df.write.parquet(attempt_dir)
            row_count = spark.read.schema(output_df.schema).parquet(attempt_dir).count()
            checkpoints.create_text(
                marker_name, json.dumps({"attempt": attempt_id, "rows": row_count})
            )
        marker = json.loads(checkpoints.read_text(marker_name))
        log.info(
            "%s: %d rows%s",
            name,
            marker["rows"],
            ", from an earlier run" if is_finished else "",
        )
        version = marker["attempt"]
        docs = spark.read.parquet(checkpoints.path(f"{name}/{version}"))
    return docs
