"""Session helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.model import schema_of

log = logging.getLogger("spendmart")


def build_session(app_name: str = "spendmart", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs are written for: adaptive query
    execution (partition coalescing and skew-join splitting), UTC session
    time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    In local mode an unset folder is replaced by a fresh temporary one, which
    is then registered as the session's checkpoint folder. On a cluster the
    setting must name shared storage, so an unset one is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no SparkContext here; the
        # setting is read from the session configuration alone.
        if configured:
            return configured
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs") from None
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendmart-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")


def application_id(spark: SparkSession) -> str:
    """Identifier of the running application."""
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return spark.conf.get("spark.app.id", "remote")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/spendmart/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Run independent Spark actions from several driver threads so their
    jobs share the cluster; returns their results in order and re-raises the
    first failure."""
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def literal_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A small table of literal rows built inside the JVM (no Python worker
    needed to decode them). ``schema`` is a StructType or a
    ``name type, ...`` list."""
    struct = schema_of(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    records = [
        F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, struct.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*records)))
