"""Where the jobs keep their tables.

Tables under one root folder, on the cluster's shared file system:

- ``staging`` -- typed batches, partitioned by ``load_id``
- ``raw`` -- the merged roster history, partitioned by ``season``
- ``dim/{nation,team,role,player}`` -- dimensions
- ``fact`` -- the season fact, partitioned by ``year``
- ``gate/...`` -- rule results and verdicts per batch or season
- ``quarantine/...`` and ``clean/...`` -- row-level splits
- ``marts/<name>`` -- result tables

Nothing is ever overwritten. Every write goes to a new folder
``<table>/version=<n>-<id>``, and a small record, ``commits/<n>.json``, names
the folders that make up each table, partition by partition. All writes of one
:meth:`Warehouse.run` appear with its record, so readers see the tables of one
run together, and a run that fails leaves what was there before. One run may
write at a time; reading is always safe.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlake.session import warehouse_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if there is no such folder."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


class Warehouse:
    """A root folder holding one deployment's staged, raw, star and result tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._running = False
        # Of each table: its schema, and the version folders of each partition ("" for the whole of an unpartitioned one).
        self._tables: dict[str, dict] = {}
        self._last = 0

    @classmethod
    def default(cls, spark: SparkSession) -> Warehouse:
        return cls(spark, warehouse_root(spark))

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Warehouse:
        """A new, empty warehouse under the shared root, unique to this call."""
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return cls(spark, f"{warehouse_root(spark)}/runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # Commits

    def _load(self) -> None:
        """Take up the latest record; inside a run, what the run has written so far stays."""
        if self._running:
            return
        names = [n for n in list_names(self.spark, self.path("commits")) if n.endswith(".json") and n[0].isdigit()]
        last = max((int(n.split(".")[0]) for n in names), default=0)
        if last > self._last:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
            fs, p = _fs(self.spark, self.path("commits", f"{last:09d}.json"))
            stream = fs.open(p)
            try:
                self._tables, self._last = json.loads(text(stream, "UTF-8")), last
            finally:
                stream.close()

    def _commit(self) -> None:
        number = self._last + 1
        fs, target = _fs(self.spark, self.path("commits", f"{number:09d}.json"))
        _, draft = _fs(self.spark, self.path("commits", f"draft-{uuid.uuid4().hex}"))
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(self._tables).encode()))
        stream.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another run has written to {self.root} in the meantime")
        self._last = number

    @contextmanager
    def run(self) -> Iterator[None]:
        """Make all writes inside visible together, or none of them if it fails. An inner run is part of the outer one."""
        if self._running:
            yield
            return
        self._load()
        before = json.dumps(self._tables)
        self._running = True
        try:
            yield
            if json.dumps(self._tables) != before:
                self._commit()
        except BaseException:
            self._tables = json.loads(before)
            raise
        finally:
            self._running = False

    # Reading

    def exists(self, *parts: str) -> bool:
        """Whether this table, or one in this folder of tables, was written."""
        self._load()
        name = "/".join(parts)
        return any(t == name or t.startswith(name + "/") for t in self._tables)

    def read(self, *parts: str) -> DataFrame | None:
        """A table as of now, or None when it was never written."""
        self._load()
        table = "/".join(parts)
        entry = self._tables.get(table)
        if entry is None:
            return None
        schema = T.StructType.fromJson(entry["schema"])
        folders = [self.path(table, v, p).rstrip("/") for p, versions in entry["parts"].items() for v in versions]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*folders).select(*schema.names)

    def partitioned(self, *parts: str) -> bool:
        """Whether a table is stored partition by partition; False if it was never written."""
        self._load()
        return "" not in self._tables.get("/".join(parts), {"parts": {"": []}})["parts"]

    def read_published(self, table: str) -> DataFrame | None:
        return self.read("marts", table)

    # Writing

    def _write(self, df: DataFrame, table: str, partition_by: str | None, keep: str) -> str:
        """Write ``df`` as a new version and return its name; ``keep`` says what stays: "nothing", "others" (other partitions) or "all"."""
        with self.run():
            version = f"version={self._last + 1}-{uuid.uuid4().hex[:8]}"
            target = self.path(table, version)
            writer = df.write.mode("errorifexists")
            (writer.partitionBy(partition_by) if partition_by else writer).parquet(target)
            written = [n for n in list_names(self.spark, target) if "=" in n] if partition_by else [""]
            old = {} if keep == "nothing" else self._tables.get(table, {}).get("parts", {})
            new = {p: [*(old.get(p, []) if keep == "all" else []), version] for p in written}
            self._tables[table] = {"schema": df.schema.jsonValue(), "parts": old | new}
            return version

    def replace_partitions(
        self, df: DataFrame, table: str, partition_by: str, rebalance: bool = False, covering: Iterable[int] = ()
    ) -> None:
        """Replace exactly the partitions present in ``df``; others stay, except those of ``covering``, which go.

        With ``rebalance``, rows are rebalanced on ``partition_by`` before
        the write (the ``REBALANCE`` hint): each write task then holds one
        table partition, so it writes few, large files, and adaptive execution
        splits an oversized table partition (a season holding a third of all
        rows) into several tasks and merges small ones. No sampling pass is
        needed, so the upstream plan runs once. An empty ``df`` replaces
        nothing.
        """
        with self.run():
            version = self._write(df.hint("rebalance", partition_by) if rebalance else df, table, partition_by, "others")
            parts = self._tables[table]["parts"]
            # Without rows there is no new folder, and the old one no longer counts.
            for name in [f"{partition_by}={value}" for value in covering]:
                if parts.get(name, [version]) != [version]:
                    del parts[name]

    def replace_partition(self, df: DataFrame, table: str, column: str, value: int) -> DataFrame:
        """Replace one partition with ``df``, also when ``df`` has no rows, and read it back."""
        with self.run():
            kind = df.schema[column].dataType if column in df.columns else "int"
            self.replace_partitions(df.withColumn(column, F.lit(value).cast(kind)), table, column, covering=[value])
            return self.read(table).where(F.col(column) == value)

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to an unpartitioned table."""
        self._write(df, table, None, "all")

    def overwrite(self, df: DataFrame, table: str, partition_by: str | None = None) -> None:
        """Replace the whole table, partitions that ``df`` has no rows for included."""
        self._write(df.hint("rebalance", partition_by) if partition_by else df, table, partition_by, "nothing")

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Replace the result table ``table`` and read it back."""
        self.overwrite(df, f"marts/{table}")
        return self.read("marts", table)

    def lineage_cutter(self):
        """A ``(df, name) -> df`` that materialises ``df`` and cuts its lineage.

        Uses a reliable checkpoint in the cluster's checkpoint folder when one
        is configured, otherwise a table written under this warehouse.
        """
        from squadlake.session import checkpoint_dir_of

        if checkpoint_dir_of(self.spark) and self.spark.sparkContext.getCheckpointDir():
            return lambda df, name: df.checkpoint(eager=True)
        run = uuid.uuid4().hex[:8]

        def write_back(df: DataFrame, name: str) -> DataFrame:
            target = self.path("work", run, name)
            df.write.mode("errorifexists").parquet(target)
            return self.spark.read.parquet(target)

        return write_back
