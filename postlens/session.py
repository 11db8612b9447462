"""Spark session defaults and the shared folder jobs write to."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings the jobs are tuned for. Adaptive execution coalesces the
# small KPI shuffles, splits skewed join partitions and picks broadcast joins
# from runtime sizes; timestamps are naive, so the zone is pinned.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Saved pages are tens of kilobytes each; smaller Arrow batches keep a
    # Python worker's input to tens of megabytes.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "postlens", shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor sees (HDFS, object
    storage). When it is unset, the context's own checkpoint folder is used if
    there is one, else a folder in the session's warehouse; the context's
    checkpoint folder is then pointed at it so ``checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/postlens_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for a named job output."""
    return os.path.join(checkpoint_root(spark), "postlens", *parts)


def _output_root(spark: SparkSession, tables_dir: str, parts: tuple[str, ...]) -> str:
    """The folder of a named job's runs over one tables folder; other tables folders never share it."""
    key = hashlib.md5(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:12]
    return job_dir(spark, key, *parts)


@contextmanager
def new_output(spark: SparkSession, tables_dir: str, *parts: str) -> Iterator[str]:
    """A new folder for one run of a named job, published once the block ends without an error.

    A rerun never touches what earlier runs wrote, so their results stay readable, and a failed run leaves the last
    good output in place. Old runs can be deleted when nobody reads them any more.
    """
    root = _output_root(spark, tables_dir, parts)
    path = os.path.join(root, uuid.uuid4().hex)
    yield path
    run = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    run.coalesce(1).write.mode("append").parquet(os.path.join(root, "published"))


def output_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """The output folder that a named job published last over one tables folder."""
    runs = spark.read.parquet(os.path.join(_output_root(spark, tables_dir, parts), "published"))
    return runs.agg(F.max_by("path", "published_at")).first()[0]


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared checkpoint root, for one run's scratch output."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back, which cuts the lineage.

    Files are written after adaptive execution has merged small partitions, so small tables stay cheap to read.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
