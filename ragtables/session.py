"""Session-level settings shared by the jobs: where tables are stored and checkpointed."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

STORE_CONF = "spark.ragtables.store.dir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def store_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    ``spark.ragtables.store.dir`` wins; otherwise the session's warehouse folder is used,
    which on a cluster is the shared table location.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        sc = spark.sparkContext
        if not sc.master.startswith("local") and not sc.getConf().contains("spark.sql.warehouse.dir"):
            # Spark's default is a folder of the driver's machine, which executors don't share.
            raise ValueError(f"on a cluster, set {STORE_CONF} or spark.sql.warehouse.dir to shared storage")
    return _join(root, "ragtables")


def store_path(spark: SparkSession, *parts: str) -> str:
    return _join(store_root(spark), *parts)


def run_id() -> str:
    """A fresh, sortable run identifier: UTC time plus a short random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


def run_path(spark: SparkSession, job: str) -> str:
    """A folder of the store that belongs to one run of ``job`` only."""
    return store_path(spark, "runs", job, run_id())


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Falls back to a folder of the store when the session names none.
    """
    sc = spark.sparkContext
    cp = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not cp:
        cp = store_path(spark, "_checkpoints")
        sc.setCheckpointDir(cp)
    return cp


def raise_window_group_limit(spark: SparkSession, k: int) -> None:
    """Let Catalyst keep its per-partition top-k (WindowGroupLimit) for ``k`` up to the given rank."""
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    if current < k:
        spark.conf.set(key, str(k))


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's intermediate tables, under the checkpoint folder.

    Jobs write tables they read more than once (embedded records, ranked rows, search
    inputs) here, which cuts the lineage and survives the loss of executors.
    """
    return _join(checkpoint_dir(spark), "ragtables", job, run_id())
