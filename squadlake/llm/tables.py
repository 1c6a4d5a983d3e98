"""Intermediate tables on shared storage, and slicing of Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from squadlake.session import warehouse_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Have a setting of the session hold inside."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _shuffles_deleted(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each query inside as soon as it ends, not when the driver next collects garbage."""
    return _setting(spark, SHUFFLE_CLEANUP, "true")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage: what follows rereads files every executor can see, so a
    lost executor costs only its own tasks. The shuffles behind ``df`` are
    deleted once it is written.
    """
    spark = df.sparkSession
    path = f"{warehouse_root(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"
    with _shuffles_deleted(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by_key(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """As :func:`stored`, with one row for each value of ``keys``, bucketed by them.

    Joins on the keys then leave the table's rows where they are.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(buckets, *keys).dropDuplicates(keys)
    writer = rows.write.option("compression", "zstd").option("path", f"{warehouse_root(spark)}/work/{table}")
    # Each task holds one bucket. Allowed to keep a file open, Spark doesn't sort the rows by bucket first.
    with _shuffles_deleted(spark), _setting(spark, OPEN_WRITERS, "1"):
        writer.bucketBy(buckets, *keys).saveAsTable(table)
    return spark.table(table)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4_000_000
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``max_bytes`` of ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a null text counts as an empty one."""
    return pc.fill_null(batch[column], "").to_pylist()


def gather_ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s : s + n]`` for every pair of ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[shift + np.arange(total)]
