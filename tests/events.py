"""Collect job execution metrics from Spark's event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class SparkMetrics:
    """Metrics summed over all tasks. ``read`` includes checkpoint reads; ``joined`` counts join output rows."""

    jobs: int = 0
    read: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0
    joined: int = 0
    written: int = 0


@contextmanager
def recorded(spark: SparkSession, scratch: Path) -> Iterator[SparkMetrics]:
    """Log the block's Spark events to a new directory under ``scratch``. The metrics are populated on exit."""
    log_dir = Path(tempfile.mkdtemp(dir=scratch))
    metrics = SparkMetrics()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events", encoding="utf-8") as log_file:
        _accumulate_metrics(list(map(json.loads, log_file)), metrics)


def _iter_join_accumulator_ids(node: dict) -> Iterator[int]:
    if "Join" in node["nodeName"]:
        yield from (
            metric["accumulatorId"]
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
    for child in node["children"]:
        yield from _iter_join_accumulator_ids(child)


def _accumulate_metrics(events: list[dict], metrics: SparkMetrics) -> None:
    join_acc_ids = {
        acc_id
        for event in events
        if "sparkPlanInfo" in event
        for acc_id in _iter_join_accumulator_ids(event["sparkPlanInfo"])
    }
    for event in events:
        metrics.jobs += event["Event"] == "SparkListenerJobStart"
        if task_metrics := event.get("Task Metrics"):
            metrics.read += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.written += task_metrics["Output Metrics"]["Records Written"]
            metrics.joined += sum(
                int(acc["Update"])
                for acc in event["Task Info"]["Accumulables"]
                if acc["ID"] in join_acc_ids
            )
