"""Session settings and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
The cluster names it in ``spark.checkpoint.dir``.  A local session may leave that
unset and then uses a folder under its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Recommended settings: adaptive execution for runtime re-planning and skew
# splitting, UTC so that timestamps print as the wall-clock text they came from.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dockflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  Only in a local session that
    leaves it unset is a folder under the warehouse chosen, and then it is also registered as the
    checkpoint folder so that ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = _strip_scheme_slash(warehouse) + "/_dockflow_checkpoints"
    if not (sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None):
        sc.setCheckpointDir(current)
    return _strip_scheme_slash(current)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/dockflow/{purpose}-{uuid.uuid4().hex[:12]}"


def run_suffix() -> str:
    """A short unique suffix for catalog names created by one run."""
    return uuid.uuid4().hex[:10]


def materialize(df):
    """Write ``df`` to the shared checkpoint folder once and cut its lineage.

    The frame is cached for the duration of the checkpoint, because writing a
    checkpoint otherwise recomputes the frame a second time after counting it.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
