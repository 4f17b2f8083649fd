"""Session helpers: checkpoint folder discovery and scratch paths.

Iterative jobs cut lineage with ``DataFrame.checkpoint()``, which needs a
checkpoint folder shared by the whole cluster.  The folder comes from the
session (``spark.checkpoint.dir``, or one already set on the SparkContext).
Only a local-mode session without one gets a private folder under the
system temp directory, so tests and laptops work unconfigured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster checkpoint folder, configuring the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tabml-ckpt-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "iterative jobs checkpoint there"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path beside the checkpoints for intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str):
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Where a job writes its table ``name``: inside ``out_dir`` when given, else a fresh scratch folder."""
    if out_dir:
        return os.path.join(out_dir.rstrip("/"), name)
    return scratch_path(spark, name)
