"""Recommended Spark configuration for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Cleaning or encoding a wide row can generate a method too large to JIT-compile, which halves
# throughput. With the limit set to match HotSpot's, Spark generates many small methods instead.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_HOTSPOT_METHOD_BYTES = "8000"

# Streaming queries keep state for every candidate, which is too much to hold on the heap. With changelog
# checkpointing, each micro-batch persists only the keys it changed.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    _METHOD_LIMIT: _HOTSPOT_METHOD_BYTES,
    # Recording a call site for every column expression slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A rebuild generates far more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Streaming queries run in their own sessions; sharing a class loader lets them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **_ROCKSDB_STATE_CONFIG,
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings; ``overrides`` take precedence."""
    config = {**RECOMMENDED_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName("marksheet").config(map=config).getOrCreate()


def configure_for_wide_rows(spark: SparkSession) -> None:
    """Set the codegen method size limit unless the session already configures one."""
    _set_config_defaults(spark, {_METHOD_LIMIT: _HOTSPOT_METHOD_BYTES})


def configure_for_large_state(spark: SparkSession) -> None:
    """Use RocksDB for streaming state unless the session already configures a state store."""
    _set_config_defaults(spark, _ROCKSDB_STATE_CONFIG)


def _set_config_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
