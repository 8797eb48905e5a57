"""Stored tables on plain Parquet with all-or-nothing replacement.

Spark's Parquet writer cannot delete or merge rows in place and cannot
overwrite a path it is reading.  A stored table here is therefore a sequence of
immutable *versions*:

    <location>/data/v<n>/[part=<value>/]part-*.parquet   rows written by write n
    <location>/_manifest/v<n>/part-0.json               which version serves each part

A write first stores its rows under a fresh ``data/v<n>`` folder, then commits
a manifest that maps every partition value to the version folder that serves
it.  Readers follow the newest committed manifest only, so

* a write that stops halfway is invisible and is simply redone by the next run;
* an incremental write rewrites only the partitions it touches; untouched
  partitions keep pointing at their old folders;
* a partition that loses all its rows just disappears from the manifest;
* earlier versions stay readable (``read(version=...)``), and nothing is deleted.

Version folders that no manifest references are leftovers of stopped runs;
retention of old versions is left to the operator of the storage.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.relational import packed, unpacked

# Ids are most of what tables hold.  Snappy leaves their random hexadecimal digits as long as they are.
PARQUET_OPTIONS = {"compression": "zstd"}

_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def work_root(spark: SparkSession) -> str:
    """The shared folder for working tables: ``spark.checkpoint.dir`` of the session.

    On a cluster this setting must name storage that every executor can reach.  Only a
    session within one process may leave it out and uses its warehouse folder instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/emporium/{name}/{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session has a checkpoint folder for ``DataFrame.checkpoint`` and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = f"{work_root(spark)}/emporium/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def run_together(jobs: dict[str, Callable[[], object]], at_once: int = 4) -> dict:
    """Run jobs that do not depend on each other a few at a time, and return what each gives.

    Tables often end in a few short tasks that leave most of a cluster idle; other
    tables' tasks fill it.  The first failure is raised once all running jobs have ended.
    """
    with ThreadPoolExecutor(at_once) as pool:
        started = {name: pool.submit(job) for name, job in jobs.items()}
    return {name: job.result() for name, job in started.items()}


# ------------------------------------------------------------ file system


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder ([] when it does not exist)."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_small_json(spark: SparkSession, path: str) -> dict:
    """A small JSON file read on the driver, which spares a Spark job for every table read."""
    fs, p = hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_small_json(spark: SparkSession, folder: str, content: dict) -> None:
    """A small JSON file as the only part of a new folder; the marker written last makes it count."""
    for name, text in (("part-0.json", json.dumps(content)), ("_SUCCESS", "")):
        fs, p = hadoop_fs(spark, f"{folder}/{name}")
        stream = fs.create(p, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


# ------------------------------------------------------------ versioned table


@dataclass
class Manifest:
    version: int
    entries: list[tuple[str | None, int]]  # (part value, data version)
    schema: T.StructType
    tag: str | None = None


class VersionedTable:
    """A Parquet table replaced or upserted by whole versions; see the module docstring."""

    def __init__(self, spark: SparkSession, location: str, partition_column: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.partition_column = partition_column

    # -------------------------------------------------------------- layout

    def _data(self, version: int) -> str:
        return f"{self.location}/data/v{version}"

    def _manifest(self, version: int) -> str:
        return f"{self.location}/_manifest/v{version}"

    def _versions(self, sub: str) -> list[int]:
        out = []
        for name in list_children(self.spark, f"{self.location}/{sub}"):
            if name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def _next_version(self) -> int:
        used = self._versions("data") + self._versions("_manifest")
        return (max(used) + 1) if used else 1

    # -------------------------------------------------------------- reading

    def manifest(self, version: int | None = None) -> Manifest | None:
        """The newest committed manifest (or the given one); None when the table is empty."""
        committed = [v for v in self._versions("_manifest") if is_committed(self.spark, self._manifest(v))]
        if version is not None:
            committed = [v for v in committed if v == version]
        if not committed:
            return None
        v = committed[-1]
        stored = read_small_json(self.spark, f"{self._manifest(v)}/part-0.json")
        return Manifest(v, [tuple(e) for e in stored["entries"]], T.StructType.fromJson(stored["schema"]), stored["tag"])

    def exists(self) -> bool:
        return self.manifest() is not None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table as of its newest committed manifest, or None when never written.

        Versions written before a column was added lack it; it reads as NULL there.
        """
        m = self.manifest(version)
        if m is None:
            return None
        by_version: dict[int, list[str | None]] = {}
        for part, ver in m.entries:
            by_version.setdefault(ver, []).append(part)
        if not by_version:
            return None if self.partition_column is None else self.spark.createDataFrame([], m.schema)
        out = None
        for ver, parts in sorted(by_version.items()):
            # The declared schema fills columns that a version lacks and spares reading its file footers.
            df = self.spark.read.schema(m.schema).parquet(self._data(ver))
            if self.partition_column:
                pc = F.col(self.partition_column)
                cond = pc.isin([p for p in parts if p is not None])
                df = df.where(cond | pc.isNull() if None in parts else cond)
            out = df if out is None else out.union(df)
        return out.select(*m.schema.names)

    # -------------------------------------------------------------- writing

    def _parts_written(self, version: int) -> list[str | None]:
        if not self.partition_column:
            return [None]
        prefix = f"{self.partition_column}="
        parts = []
        for name in list_children(self.spark, self._data(version)):
            if name.startswith(prefix):
                value = _unescape_part(name[len(prefix):])
                parts.append(None if value == _NULL_PART else value)
        return parts

    def _gathered(self, df: DataFrame) -> DataFrame:
        """``df`` with the rows of one partition value in few tasks, so each value gets a few files instead of one per task.

        Adaptive execution splits a value that is too large for one task and merges small ones.
        """
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != self.partition_column]
        return unpacked(packed(df, *texts).hint("rebalance", self.partition_column), *texts)

    def _write_data(self, df: DataFrame, version: int, gather: bool = True) -> None:
        if self.partition_column:
            df = self._gathered(df) if gather else df
            df.write.options(**PARQUET_OPTIONS).mode("errorifexists").partitionBy(self.partition_column).parquet(self._data(version))
        else:
            df.write.options(**PARQUET_OPTIONS).mode("errorifexists").parquet(self._data(version))

    def _commit(self, version: int, entries: list[tuple[str | None, int]], schema: T.StructType, tag: str | None) -> None:
        content = {"entries": entries, "schema": schema.jsonValue(), "tag": tag}
        write_small_json(self.spark, self._manifest(version), content)

    def replace(self, df: DataFrame, tag: str | None = None, gather: bool = True) -> int:
        """Replace the whole table with ``df``; returns the committed version.

        ``tag`` is stored with the version (for example the run time that made it).  Without
        ``gather`` every task writes its own rows, which spares a shuffle and leaves few files
        where the rows belong to one or two partition values.
        """
        version = self._next_version()
        self._write_data(df, version, gather)
        self._commit(version, [(p, version) for p in self._parts_written(version)], df.schema, tag)
        return version

    def replace_parts(self, df: DataFrame, affected: list[str | None], tag: str | None = None, gather: bool = True) -> int:
        """Replace only the ``affected`` partitions with the rows of ``df``.

        ``df`` must hold the complete new content of those partitions and no rows
        of other partitions.  An affected partition with no rows in ``df`` is
        emptied.  Columns new in ``df`` are appended to the table's columns; no
        column is dropped.  ``tag`` and ``gather`` are those of :meth:`replace`.
        """
        if not self.partition_column:
            raise ValueError("replace_parts needs a partitioned table")
        current = self.manifest()
        version = self._next_version()
        self._write_data(df, version, gather)
        written = set(self._parts_written(version))
        affected_set = set(affected) | written
        kept = [] if current is None else [e for e in current.entries if e[0] not in affected_set]
        entries = kept + [(p, version) for p in sorted(written, key=lambda x: (x is None, x or ""))]
        old = [] if current is None else current.schema.fields
        known = {f.name for f in old}
        self._commit(version, entries, T.StructType(old + [f for f in df.schema.fields if f.name not in known]), tag)
        return version


def _unescape_part(text: str) -> str:
    """Undo the %XX escaping Spark applies to partition folder names."""
    return unquote(text)
