"""Where jobs keep intermediate files, the cluster's shared checkpoint folder, and settings for single steps."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that materialise text or cut lineage write below it, so the files
    survive the loss of any executor. Raises when the session names none.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured and current is None:
        spark.sparkContext.setCheckpointDir(configured)
    folder = configured or current
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running this job"
        )
    return folder


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint folder for one run of a job."""
    return os.path.join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """``key`` has another value for the Spark jobs that run meanwhile."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)
