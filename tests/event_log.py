"""Helpers for collecting scan and shuffle metrics for a block of code from Spark's event log."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the Spark events logged during the block."""
    log_dir = Path(tempfile.mkdtemp(dir=folder))
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    events = []
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (log_dir / "block").read_text().splitlines())


@contextmanager
def shuffled_rows(spark: SparkSession, folder: Path) -> Iterator[list[tuple[str, int]]]:
    """Yield a list that is populated on exit with the description and rows written for each shuffle in the block."""
    shuffles, counts, exchanges = [], Counter(), {}
    with logged_events(spark, folder) as events:
        yield shuffles
    plan_nodes = [
        event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
    ]
    for node in plan_nodes:
        plan_nodes += node["children"]
        write_metrics = (
            metric
            for metric in node["metrics"]
            if metric["name"] == "shuffle records written"
        )
        exchanges |= {
            metric["accumulatorId"]: node["simpleString"] for metric in write_metrics
        }
    for task in (
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ):
        counts.update(
            {
                acc["ID"]: int(acc["Update"])
                for acc in task["Accumulables"]
                if acc["ID"] in exchanges
            }
        )
    shuffles += [
        (exchanges[accumulator_id], n_rows) for accumulator_id, n_rows in counts.items()
    ]


@contextmanager
def scanned_rows(spark: SparkSession, folder: Path) -> Iterator[Counter[str]]:
    """Yield a counter that is populated on exit with the rows each Parquet scan decoded, keyed by scan description."""
    counts, scans = Counter(), {}
    with logged_events(spark, folder) as events:
        yield counts
    plan_nodes = [
        event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
    ]
    for node in plan_nodes:
        plan_nodes += node["children"]
        if node["nodeName"].startswith("Scan parquet"):
            [rows_metric] = [
                metric
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            ]
            scans[rows_metric["accumulatorId"]] = (
                f"{node['metadata']['Location']} {node['metadata']['ReadSchema']}"
            )
    for task in (
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ):
        counts.update(
            {
                scans[acc["ID"]]: int(acc["Update"])
                for acc in task["Accumulables"]
                if acc["ID"] in scans
            }
        )


def count_scanned_rows(counts: Counter[str], *substrings: str) -> int:
    """Sum the row counts of the scans whose description (location and read schema) contains all ``substrings``."""
    return sum(
        n_rows
        for scan, n_rows in counts.items()
        if all(substring in scan for substring in substrings)
    )
