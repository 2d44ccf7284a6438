"""The exam jobs and reports, composed from the operators.

In each subpackage, ``queries`` binds the jobs to a data folder as functions of ``(spark, folder)``.
The other modules take DataFrames, so they are independent of the data source.
"""

from pyspark.sql import SparkSession

from marksheet.operators.materialize import new_shared_dir
from marksheet.sinks.store import Store


def open_output_store(spark: SparkSession, output: str | None, label: str) -> Store:
    """Open the store at ``output``, defaulting to a new store in the cluster's shared directory."""
    return Store(spark, output or new_shared_dir(spark, label))
