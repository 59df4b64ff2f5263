"""Where jobs keep their state and outputs, and session defaults.

Jobs never invent machine-local paths.  Streaming checkpoints and lineage cuts
go under the folder the cluster names in ``spark.checkpoint.dir``; tables go
under ``spark.sql.warehouse.dir``.  Both are read from the running session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when the session names none: a job that checkpoints must not fall
    back to a folder that only one machine can see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    return path.rstrip("/")


def table_root(spark: SparkSession) -> str:
    """The warehouse folder of the session, where written tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root.

    Each call gets its own folder, so two runs never share a checkpoint or a
    sink by accident.  Callers that want to resume pass their own folder.
    """
    base = root if root is not None else checkpoint_root(spark)
    return f"{base}/solweave/{job}/{uuid.uuid4().hex}"


def table_path(spark: SparkSession, name: str) -> str:
    """A fresh location for a table written by one run of a job."""
    return f"{table_root(spark)}/solweave/{name}/{uuid.uuid4().hex}"
