"""Session settings the models rely on.

The models assume a UTC session clock and ANSI SQL semantics (a bad cast or
index raises unless wrapped in ``try_*``), with adaptive execution so that
join strategies, partition counts and skewed partitions are re-planned from
runtime statistics.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the models depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None,
    app_name: str = "lorehouse",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    web_ui: bool = False,
) -> SparkSession:
    """Create (or reuse) a session with the settings the models rely on.

    The Spark web UI stays off unless ``web_ui`` is set, so batch runs open
    no port of their own.
    """
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config("spark.ui.enabled", "true" if web_ui else "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and staged tables.

    Jobs that cut lineage write there.  Where none is named, a session that
    runs in this one process gets a scratch folder; on a cluster, where
    executors could not see such a folder, that is an error.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[[^-]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="lorehouse-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured.rstrip("/")
