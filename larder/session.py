"""Session construction and the shared work folder.

Jobs that write (lake layers, catalog tables, stream checkpoints, lineage
cuts) put their files under one shared folder.  It is taken, in this order,
from the ``larder.work.dir`` session setting or from the checkpoint folder the
cluster names in ``spark.checkpoint.dir``.  Nothing falls back to a
machine-local temporary folder: on a cluster every executor must see it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "larder.work.dir"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings every job relies on: a UTC session, adaptive execution with skew
# handling, and ANSI SQL semantics (bad input raises unless a try_ form is used).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "larder", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if one is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder where jobs keep their lake, tables and checkpoints."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/larder"
    raise RuntimeError(
        "no shared work folder: set spark.checkpoint.dir for the cluster "
        f"or the session setting {WORK_DIR_CONF}"
    )


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the work folder, e.g. ``job_dir(spark, 'lake')``."""
    return "/".join([work_dir(spark), *[p.strip("/") for p in parts]])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before steps whose input must not be recomputed (non-deterministic
    ids, or a table that the next step overwrites).  The checkpoint is
    reliable: a lost executor does not lose it.  The shuffle files that led to
    it are released at once, so a long job holds one step's files at a time.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(job_dir(spark, "checkpoints"))
    before = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, before)
