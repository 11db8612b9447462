"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postlens.session import checkpoint_root

CHUNK_BYTES = 1 << 18
BATCH_ROWS = 1000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    This cuts the lineage: a lost executor costs at most the tasks it ran, and
    a table that several later steps read is computed once.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Have this session send at most ``BATCH_ROWS`` rows at a time to Python workers, or fewer if it is set so.

    Whole documents are long, and both an executor's JVM and its workers hold a batch several times over.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(setting))
    if rows <= 0 or rows > BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """Cut a string column into lists of about ``limit`` bytes of text, one row at least; null becomes "".

    Vectorised text work needs several times the size of its input, so the
    slices keep a Python worker's memory flat however long the documents are.
    """
    part, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
