"""Session settings the jobs rely on, and shared scratch folders.

Jobs call :func:`configure` on the session they are given. It only sets SQL
options that change results (time zone, JSON duplicate keys); cluster sizing is
left to whoever builds the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# SQL options every job depends on for correct results.
REQUIRED_SQL_CONF = {
    # Dates and timestamps are reported in UTC.
    "spark.sql.session.timeZone": "UTC",
    # JSON objects with a repeated key keep the last value, as JSON parsers
    # used by crawlers do, instead of failing to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let adaptive execution pick join strategies and coalesce small shuffles.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL options the jobs need to an existing session."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_SQL_CONF)
    conf.update({
        "spark.ui.enabled": "false",
        "spark.driver.memory": "8g",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    })
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions.

    On a cluster the folder must be shared storage named by the cluster in
    ``spark.checkpoint.dir``; a machine-local folder would be lost with its
    executor, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    local = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def together(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps side by side and return their results in order.

    Every step has ended before an error of one is raised. Their Spark jobs belong to the
    job group of the caller, so stopping a stream stops them too.
    """
    own = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        running = [pool.submit(own(step)) for step in steps]
    return [step.result() for step in running]
