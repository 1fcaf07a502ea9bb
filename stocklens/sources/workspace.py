"""Shared storage for checkpoints and for job outputs that have no explicit path."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stocklens.session import is_local_mode

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stocklens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return (
        output_dir
        or f"{get_shared_dir(spark).rstrip('/')}/stocklens/{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that executor loss cannot change the result."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()
