"""Session settings and the shared work folder.

Two things every job needs from its session:

* Constraint propagation off. The cleaning step is one predicate over every
  column next to a rename of every column; on that shape Catalyst derives a
  number of constraints exponential in the column count and planning can
  exhaust the driver's memory. Turning it off costs only inferred
  ``IS NOT NULL`` filters, which these jobs state explicitly where needed.
* A durable folder for staged tables, stream checkpoints and sinks. It is the
  folder the cluster names in ``spark.checkpoint.dir``; only a local session
  without one gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    # School years are text, also where a folder name holds nothing but digits.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Repeated texts make the extracts dense: 32 MB hold a million records, and larger splits would leave cores idle.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Java leaves larger methods uncompiled. The checks of a wide record exceed this as one method and are then split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the registry jobs rely on (idempotent)."""
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). A local session without one gets a new temporary
    folder, registered as its checkpoint directory; a cluster session without
    one is an error, since a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that stage data"
        )
    folder = tempfile.mkdtemp(prefix="padron-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return _join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def lasting_work_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The same folder for every run of one job over ``source``, so that a later run goes on with an earlier one.

    Spark adds a folder of each application's own to the checkpoint folder, so
    this one lies beside it, in the folder that ``spark.checkpoint.dir`` names.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return _join(root, f"{purpose}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)
