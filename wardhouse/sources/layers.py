"""Versioned storage layers with atomic publication.

A layer (raw, staging, warehouse) is a folder of tables. Every write of a set
of tables is a *publication*: each table is written to a fresh folder
``<root>/<table>/pub=<id>``, and only when all of them are complete is one
manifest file, listing every table of the publication, appended to
``<root>/_manifest``. Readers resolve tables through the newest manifest
entry, so they see either the complete previous publication or the complete
new one, never a mix or a partly written table. A run stopped part way
leaves folders no manifest names; they are never read, and a rerun writes a
fresh publication. Nothing is deleted or overwritten in place, so a plan can
safely read the previous publication of a table while writing the next.

A large table can be stored in slices: the rows of one key always lie in one
slice, each slice in its own folder. The next publication then writes only the
slices that change and names the folders of all others again. A table that only
grows can keep its folders and get one more with the new rows.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.sources.schemas import LINEAGE

MANIFEST_DDL = (
    "publication_id string, committed_at string, table_name string, "
    "path string, row_count bigint, columns array<string>, number bigint, slice int, slices int"
)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by every executor.

    Read from ``spark.checkpoint.dir`` or the context. A local session with
    none set gets a new private temporary folder; a cluster session with
    none set is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="wardhouse-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/wardhouse/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back.

    Cuts the lineage, so later steps neither repeat the work nor depend on an
    executor staying alive, and gives the planner the true size.
    """
    path = scratch_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def at_once(jobs: dict[str, Callable[[], DataFrame]], parallel: int = 4) -> dict[str, DataFrame]:
    """Run independent Spark jobs from a few threads; returns their results by name."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(jobs)))) as pool:
        futures = {n: pool.submit(job) for n, job in jobs.items()}
        return {n: f.result() for n, f in futures.items()}


def slice_of(key: str, slices: int) -> Column:
    """The slice from 0 that a row falls into by its key."""
    return F.pmod(F.xxhash64(key), F.lit(slices)).cast("int")


@dataclass(frozen=True)
class SlicedTable:
    """Folder and row count of each slice that has rows, of ``slices`` possible ones."""

    slices: int
    folders: dict[int, tuple[str, int]]


@dataclass(frozen=True)
class Publication:
    publication_id: str
    committed_at: str
    paths: dict[str, str]
    row_counts: dict[str, int]
    columns: dict[str, list[str] | None]
    number: int
    sliced: dict[str, SlicedTable] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str, *, traced: bool = False, only: Iterable[int] | None = None) -> DataFrame:
        """One table of the publication, without columns that only its storage needs.

        ``traced`` shows the columns that trace rows to their source. ``only``
        reads just these slices of a sliced table.
        """
        folders = [self.paths[name]]
        if name in self.sliced:
            found = self.sliced[name].folders
            folders = [path for i, (path, _) in sorted(found.items()) if only is None or i in set(only)]
        # The path of a sliced table holds no rows but its columns, for a selection without any.
        stored = spark.read.parquet(*folders or [self.paths[name]])
        shown = self.columns[name]
        return stored.select(*shown, *[c for c in LINEAGE if traced and c in stored.columns]) if shown else stored

    def parts(self, name: str) -> set[str]:
        """The folders that hold the table's rows."""
        return {path for path, _ in self.sliced[name].folders.values()} if name in self.sliced else {self.paths[name]}

    def read_unshared(self, spark: SparkSession, name: str, other: "Publication") -> DataFrame:
        """The table's rows in folders that ``other`` does not name."""
        shared = self.parts(name) & other.parts(name)
        if name in self.sliced:
            return self.read(spark, name, only={i for i, (path, _) in self.sliced[name].folders.items() if path not in shared})
        rows = self.read(spark, name)
        return rows.limit(0) if shared else rows


class Layer:
    """A folder of tables published atomically through a manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def begin(self) -> "PendingPublication":
        """Start a publication; nothing is visible until ``commit``."""
        return PendingPublication(self)

    def publish(self, frames: dict[str, DataFrame]) -> Publication:
        """Write every frame to a fresh folder, then commit them as one publication."""
        pending = self.begin()
        pending.write_all(frames)
        return pending.commit()

    def latest(self) -> Publication | None:
        """The newest committed publication, or None for an empty layer."""
        try:
            manifest = self.spark.read.schema(MANIFEST_DDL).json(self.manifest_path)
            newest = manifest.agg(
                F.max(F.struct("number", "committed_at", "publication_id")).alias("m")
            ).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        if newest is None or newest["m"] is None:
            return None
        pub_id = newest["m"]["publication_id"]
        entries = manifest.where(F.col("publication_id") == pub_id).collect()
        tables = [r for r in entries if r["slice"] is None]
        sliced = {r["table_name"]: SlicedTable(r["slices"], {}) for r in tables if r["slices"]}
        for r in entries:
            if r["slice"] is not None:
                sliced[r["table_name"]].folders[r["slice"]] = (r["path"], r["row_count"])
        return Publication(
            pub_id,
            newest["m"]["committed_at"],
            {r["table_name"]: r["path"] for r in tables},
            {r["table_name"]: r["row_count"] for r in tables},
            {r["table_name"]: r["columns"] for r in tables},
            newest["m"]["number"] or 0,
            sliced,
        )

    def folders(self) -> DataFrame:
        """Every folder (path) that any publication of the layer names."""
        return self.spark.read.schema(MANIFEST_DDL).json(self.manifest_path).select("path").distinct()

    def tables(self, *, traced: bool = False) -> dict[str, DataFrame]:
        """Every table of the newest publication (see :meth:`Publication.read`)."""
        pub = self.latest()
        if pub is None:
            return {}
        return {name: pub.read(self.spark, name, traced=traced) for name in pub.paths}

    def read(self, name: str) -> DataFrame:
        """One table of the newest publication that contains it."""
        pub = self.latest()
        if pub is None or name not in pub.paths:
            raise KeyError(f"{name} is not published in {self.root}")
        return pub.read(self.spark, name)


def _shown(columns: list[str]) -> list[str] | None:
    """The columns that readers see, or None for all."""
    return [c for c in columns if c not in LINEAGE] if set(LINEAGE) & set(columns) else None


class PendingPublication:
    """Tables written for a publication that is not yet visible to readers."""

    def __init__(self, layer: Layer):
        self.layer = layer
        self.publication_id = uuid.uuid4().hex
        self.paths: dict[str, str] = {}
        self.counts: dict[str, int] = {}
        self.columns: dict[str, list[str] | None] = {}
        self.sliced: dict[str, SlicedTable] = {}

    def write(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        """Write one table and return it read back from storage.

        ``sort_by`` sorts rows within each output file (no shuffle), which
        narrows the min/max statistics of each row group so that filters on
        those columns skip most of the data.
        """
        path = f"{self.layer.root}/{name}/pub={self.publication_id}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(path)
        stored = self.layer.spark.read.parquet(path)
        self.paths[name] = path
        self.counts[name] = stored.count()
        self.columns[name] = _shown(df.columns)
        return stored

    def write_slices(
        self, names: Sequence[str], df: DataFrame, key: str, slices: int, *, passed: Column | None = None,
        columns: list[str] | None = None, sort_by: Sequence[str] = (), unchanged: Publication | None = None, changed: Iterable[int] = (),
    ) -> None:
        """Write ``df`` in slices by ``key``, as one table or split in two.

        ``names`` holds the table and, with ``passed``, the table of the rows
        for which it is not true; the first shows only ``columns``. With
        ``unchanged``, ``df`` has all rows of the ``changed`` slices only, and
        all other slices stay as that publication stored them.
        """
        path = f"{self.layer.root}/{names[0]}/pub={self.publication_id}"
        marked = df.withColumns({"passed": F.lit(True) if passed is None else F.coalesce(passed, F.lit(False)), "slice": slice_of(key, slices)})
        # A slice is gathered for few files, but a large one is written by several tasks.
        gathered = marked.hint("rebalance", "slice").sortWithinPartitions("passed", "slice", *sort_by)
        gathered.write.mode("errorifexists").partitionBy("passed", "slice").parquet(path)
        spark = self.layer.spark
        stored = spark.read.schema(marked.schema).parquet(path)
        rows = {(r["passed"], r["slice"]): r["count"] for r in stored.groupBy("passed", "slice").count().collect()}
        kept = set(range(slices)) - set(changed) if unchanged else set()
        for name, side in zip(names, (True, False), strict=False):
            own = {i: (f"{path}/passed={str(side).lower()}/slice={i}", n) for (p, i), n in rows.items() if p is side}
            before = unchanged.sliced[name].folders if unchanged else {}
            own |= {i: before[i] for i in kept & before.keys()}
            self.paths[name] = f"{self.layer.root}/{name}/columns={self.publication_id}"
            spark.createDataFrame([], df.schema).write.parquet(self.paths[name])
            self.counts[name] = sum(n for _, n in own.values())
            self.columns[name] = (columns if side else None) or _shown(df.columns) or df.columns
            self.sliced[name] = SlicedTable(slices, own)

    def share(self, name: str, previous: Publication) -> DataFrame:
        """Take a table over from an earlier publication without writing it again."""
        self.paths[name], self.counts[name], self.columns[name] = previous.paths[name], previous.row_counts[name], previous.columns[name]
        if name in previous.sliced:
            self.sliced[name] = previous.sliced[name]
        return previous.read(self.layer.spark, name)

    def add_to(self, name: str, previous: Publication) -> DataFrame:
        """Let a table just written hold an earlier publication's rows too, in the folders where they are."""
        if not self.counts[name]:
            return self.share(name, previous)
        spark, path = self.layer.spark, self.paths[name]
        new = spark.read.parquet(path)
        before = previous.sliced[name].folders if name in previous.sliced else {0: (previous.paths[name], previous.row_counts[name])}
        folders = before | {max(before) + 1: (path, self.counts[name])}
        self.sliced[name] = SlicedTable(len(folders), folders)
        self.paths[name] = f"{self.layer.root}/{name}/columns={self.publication_id}"
        spark.createDataFrame([], new.schema).write.parquet(self.paths[name])
        self.counts[name] += previous.row_counts[name]
        return self.so_far().read(spark, name)

    def write_split(
        self, name: str, aside: str, df: DataFrame, passed: Column, columns: list[str], sort_by: list[str] | None = None
    ) -> DataFrame:
        """Write ``df`` once as two tables and return the first, read back from storage.

        Rows for which ``passed`` is true become the table ``name``, which shows
        only ``columns``; the others become the table ``aside``. Each lies in a
        partition folder of one write, so the rows are computed and stored once.
        """
        path = f"{self.layer.root}/{name}/pub={self.publication_id}"
        marked = df.withColumn("passed", passed)
        marked.sortWithinPartitions("passed", *(sort_by or [])).write.mode("errorifexists").partitionBy("passed").parquet(path)
        spark = self.layer.spark
        stored = spark.read.schema(marked.schema).parquet(path)
        rows = {r["passed"]: r["count"] for r in stored.groupBy("passed").count().collect()}
        for table, side, shown in ((name, True, columns), (aside, False, _shown(df.columns))):
            self.paths[table] = f"{path}/passed={str(side).lower()}"
            self.counts[table] = rows.get(side, 0)
            self.columns[table] = shown
            if side not in rows:
                spark.createDataFrame([], df.schema).write.parquet(self.paths[table])
        return spark.read.parquet(self.paths[name]).select(*columns)

    def write_all(
        self, frames: dict[str, DataFrame], sort_by: dict[str, list[str]] | None = None, parallel: int = 4
    ) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs; returns them read back.

        Each table is its own job, so small tables no longer wait for one
        another and the cluster stays busy; results are the same as writing
        them one by one.
        """
        sort_by = sort_by or {}
        return at_once({n: partial(self.write, n, df, sort_by.get(n)) for n, df in frames.items()}, parallel)

    def so_far(self, committed_at: str = "", number: int = 0) -> Publication:
        """The tables written until now, as the publication that they will be part of."""
        return Publication(
            self.publication_id, committed_at, dict(self.paths), dict(self.counts), dict(self.columns), number, dict(self.sliced)
        )

    def commit(self) -> Publication:
        """Make every written table visible at once by appending one manifest file.

        Publications are numbered, so the newest one does not depend on clocks.
        """
        last = self.layer.latest()
        number = last.number + 1 if last else 1
        committed_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        table = lambda n: self.sliced[n].slices if n in self.sliced else None
        rows = [
            (self.publication_id, committed_at, n, self.paths[n], self.counts[n], self.columns[n], number, None, table(n))
            for n in self.paths
        ]
        rows += [
            (self.publication_id, committed_at, n, path, count, None, number, i, own.slices)
            for n, own in self.sliced.items()
            for i, (path, count) in own.folders.items()
        ]
        (
            self.layer.spark.createDataFrame(rows, MANIFEST_DDL)
            .coalesce(1)
            .write.mode("append")
            .json(self.layer.manifest_path)
        )
        return self.so_far(committed_at, number)
