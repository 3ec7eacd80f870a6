"""Session settings and the shared scratch location used by jobs that write state."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

#: Settings every job of the library expects: UTC wall clock, adaptive execution with
#: skew handling, and Arrow for the few Python-side steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidewell", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When neither is
    set, a folder under the SQL warehouse is used and registered as the checkpoint
    folder, so that ``DataFrame.checkpoint()`` and streaming state land in the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if root and not context_dir:
        # Set on the session after start-up: DataFrame.checkpoint() needs it on the context too.
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = context_dir
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tidewell_scratch"
        log.warning("spark.checkpoint.dir is unset; using %s", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`scratch_root` for one run of one job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe unique identifier, for tables one run creates for itself."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
