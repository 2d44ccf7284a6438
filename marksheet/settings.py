"""Limits that can be overridden per cluster through the Spark configuration."""

import re

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.marksheet.broadcastBytes"
HOT_KEY_ROWS = "spark.marksheet.hotKeyRows"
JDBC_URL = "spark.marksheet.jdbcUrl"
JDBC_CONNECTIONS = "spark.marksheet.jdbcConnections"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in uncompressed bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "50000"))


def get_jdbc_connection_count(spark: SparkSession) -> int:
    """Return the number of concurrent JDBC write tasks."""
    return int(spark.conf.get(JDBC_CONNECTIONS, "8"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
