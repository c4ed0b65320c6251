"""Session settings and the shared work folder.

Jobs that write tables need a folder every executor can reach.  It comes
from the session's ``spark.checkpoint.dir``, which a cluster points at
shared storage.  Only a local session, whose tasks all run on one machine,
gets a temporary folder if none is set.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the pipeline relies on: UTC dates, errors for values that do not
# fit their type, and adaptive execution, which
# coalesces small shuffles, splits skewed join partitions and picks
# broadcast joins from measured sizes at run time.
PIPELINE_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the pipeline relies on to a session."""
    for k, v in PIPELINE_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and re.match(r"local($|\[)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sokoni-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs that write tables"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/sokoni/{job}/{uuid.uuid4().hex}"
