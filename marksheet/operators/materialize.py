"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, replace
from threading import Thread

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from marksheet import settings
from marksheet.functions import ColumnOrName
from marksheet.sinks.files import HadoopDirectory

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8
_OBSERVATION_TIMEOUT_SECONDS = 30


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not settings.is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marksheet-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_shared_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/marksheet/{prefix}-{uuid.uuid4().hex}"
    )


def new_temp_dir(spark: SparkSession) -> str:
    """Return a path for intermediate data in a ``new_shared_dir`` that is deleted on application exit."""
    path = new_shared_dir(spark, "rows")
    HadoopDirectory(spark, path).create_until_exit()
    return f"{path}/data"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that later actions read it from shared storage."""
    get_checkpoint_dir(frame.sparkSession)
    # toDF assigns new expression ids to the columns, so the result can be joined back to its source.
    return frame.toDF(*frame.columns).checkpoint()


def checkpoint_as_parquet(frame: DataFrame) -> DataFrame:
    """Checkpoint to Parquet, which allows column pruning and gives Spark accurate size statistics."""
    path = new_temp_dir(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedFrame:
    """A checkpointed DataFrame with its row count, uncompressed size and number of partitions in use.

    After ``where`` or ``select``, these statistics are upper bounds.
    """

    frame: DataFrame
    rows: int
    size_bytes: int
    partitions: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= settings.get_broadcast_threshold(
            self.frame.sparkSession
        )

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.frame) if self.fits_broadcast else self.frame

    def gathered(self) -> DataFrame:
        """Return the DataFrame, coalesced to one partition if small so grouping or sorting needs no shuffle."""
        is_small = self.fits_broadcast and self.rows <= settings.get_hot_key_threshold(
            self.frame.sparkSession
        )
        return self.frame.coalesce(1) if is_small else self.frame

    def where(self, condition: Column) -> MaterializedFrame:
        """Filter the rows, materializing the result again if the input was too large to broadcast."""
        filtered = self.frame.where(condition)
        return (
            replace(self, frame=filtered)
            if self.fits_broadcast
            else materialize(filtered)
        )

    def select(self, *columns: ColumnOrName) -> MaterializedFrame:
        """Select or rename columns. The size estimate is reused, so the rows must not get wider."""
        return replace(self, frame=self.frame.select(*columns))


def materialize(frame: DataFrame) -> MaterializedFrame:
    """Checkpoint the DataFrame, collecting its row count and size in the same pass."""
    metrics = [
        F.count(F.lit(1)).alias("rows"),
        F.sum(_estimate_row_bytes(frame.schema)).alias("size_bytes"),
        F.max(F.spark_partition_id() + 1).alias("partitions"),
    ]
    observation = Observation()
    checkpointed = checkpoint(frame.observe(observation, *metrics))
    stats = _wait_for(observation) or _recompute_stats(checkpointed)
    return MaterializedFrame(
        checkpointed, **{name: value or 0 for name, value in stats.items()}
    )


def _wait_for(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict on timeout.

    Metrics are delivered by a listener event, which may be dropped under heavy load.
    """
    stats = {}
    thread = Thread(target=lambda: stats.update(observation.get), daemon=True)
    thread.start()
    thread.join(_OBSERVATION_TIMEOUT_SECONDS)
    return stats


def _recompute_stats(frame: DataFrame) -> dict:
    sizes = frame.select(
        _estimate_row_bytes(frame.schema).alias("size"),
        F.spark_partition_id().alias("index"),
    )
    metrics = (
        "count(*) AS rows",
        "sum(size) AS size_bytes",
        "max(index) + 1 AS partitions",
    )
    return sizes.selectExpr(*metrics).first().asDict()


def _estimate_row_bytes(schema: StructType) -> Column:
    size = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema))
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return size
