"""Save fitted models to a target and load them for reuse."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from submart.sinks.tables import TableSet


def save_model(
    spark: SparkSession, target: str | None, name: str, model: PipelineModel
) -> None:
    """Save the model to a new directory and publish it as the current version of `name`. Models may share a target."""
    table_set = TableSet(spark, target, job="the models")
    model.save(table_set.reserve(name, StructType()))
    table_set.publish()


def load_model(spark: SparkSession, target: str, name: str) -> PipelineModel:
    return PipelineModel.load(*TableSet(spark, target).locations(name))
