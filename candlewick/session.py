"""Session settings and shared-storage helpers.

Every job in this package is a plain DataFrame plan; the settings here only
make Spark's own machinery (AQE, UTC time, Arrow) behave the way the jobs
expect. Jobs that write output place it under the session's shared
checkpoint folder (``spark.checkpoint.dir``), which a cluster points at
storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources.paths import delete_folder

# Session settings every job relies on: UTC wall clock for all timestamp
# text, adaptive execution for runtime re-planning (partition coalescing,
# skew-join splitting, runtime broadcast), and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "candlewick",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key != "spark.sql.execution.arrow.pyspark.enabled":
            spark.conf.set(key, value)


@contextmanager
def session_conf(spark: SparkSession, settings: dict):
    """Apply runtime SQL settings for the duration of a block, then restore."""
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, str(v))
    try:
        yield spark
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def ensure_utc(spark: SparkSession) -> None:
    """Make the session's wall clock UTC if it is not already.

    Candle bounds, ratio times and dates are UTC text; parsing and
    formatting them in another session time zone would shift them.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster sets this to storage all executors can reach. Only when it is
    unset (a laptop or a test) does this create a private folder and register
    it as the session's checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = tempfile.mkdtemp(prefix="candlewick-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/candlewick/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder; read it back.

    Cuts the lineage (the result no longer depends on its inputs, so it can
    overwrite them, and two uses see the same rows) at the cost of a single
    computation; an RDD checkpoint would compute the plan twice.
    """
    path = job_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Tables written on the way to a result, deleted together at the end of a ``with`` block.

    The result itself must be written inside the block, with :func:`materialize`.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = job_dir(spark, label)
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once; read it back."""
        self.tables += 1
        df.write.mode("errorifexists").parquet(f"{self.path}/{self.tables}")
        return self.spark.read.parquet(f"{self.path}/{self.tables}")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        delete_folder(self.spark, self.path)


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it is small.

    Used for configuration tables (listed products, configured pairs,
    per-product summaries) whose size is bounded by configuration rather than
    by the data volume. The row count is one cheap job; above ``max_rows`` the
    plan falls back to an ordinary shuffle join that AQE may still convert.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
