"""Session settings the jobs rely on.

Jobs that write tables or stream state need a shared folder that every
executor can reach. They take it from the session's ``spark.checkpoint.dir``
setting, which a cluster points at shared storage; nothing here falls back to
a machine-local folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session does not name one, so that a job never silently
    writes to a local disk of one machine.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: point it at a folder that all executors share"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` write under the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared folder.

    Each run writes its own folder, so a table that is being read is never
    overwritten in place.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/shelfline/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_root(spark: SparkSession, table: str) -> str:
    """Stable folder of a stored table under the shared folder; versions live inside it."""
    return f"{shared_dir(spark)}/shelfline/tables/{table}"
