"""Near-duplicate vectors by product quantisation over inverted lists.

Distinct vectors are assigned to coarse lists, and what is left of each after
its list's centre is held as one short code per subspace. A vector looks up
its neighbours in every list that can hold one: by the triangle inequality a
list is skipped only if the border to it is further away than the distance the
wanted cosine allows. Of two lists only the first searches the other, and a link
counts at both ends. Inside a list, table lookups give the distance to each
coded vector; it is compared exactly if that distance, less the error of the
code, is small enough. No link is lost to the quantisation.

Most links need far fewer lists than the inequality allows. So some vectors are
first compared with all others, and the lists are searched only as far as the
links of nearly all of them need.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.components import connected_components
from wardhouse.sources.layers import stored

SAMPLE_ROWS = 16_384
CELL_ROWS = 2048
SUBSPACES, CODES = 8, 64
PROBE_ROWS, LEAST_LINKED = 2048, 100

log = logging.getLogger(__name__)


@dataclass
class ProductIndex:
    """Coarse centres and, per subspace, the code words of the residuals."""

    centres: np.ndarray
    words: list[np.ndarray]
    parts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> ProductIndex:
        centres = _k_means(sample, lists)
        rest = sample - centres[_distances(sample, centres).argmin(1)]
        parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        return cls(centres, [_k_means(rest[:, p], CODES) for p in parts], parts)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and distance to the decoded vector of each row."""
        at = _distances(x, self.centres).argmin(1)
        rest = x - self.centres[at]
        codes = np.stack([_distances(rest[:, p], w).argmin(1) for p, w in zip(self.parts, self.words, strict=True)], 1).astype(np.uint8)
        decoded = np.empty_like(rest)
        for k, (p, w) in enumerate(zip(self.parts, self.words, strict=True)):
            decoded[:, p] = w[codes[:, k]]
        return at, codes, np.sqrt(((rest - decoded) ** 2).sum(1))

    def borders(self, x: np.ndarray) -> np.ndarray:
        """Least distance of each row to any vector that each list can hold (rows x lists)."""
        far = _distances(x, self.centres)
        own = far.argmin(1)
        between = np.sqrt(_distances(self.centres, self.centres))[own]
        border = (far - far[np.arange(len(x)), own][:, None]) / (2 * np.maximum(between, 1e-12))
        border[np.arange(len(x)), own] = 0
        return border

    def lookup(self, x: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Distances of each row of ``x`` to the decoded vectors of list ``at``."""
        rest, total = x - self.centres[at], np.zeros((len(x), len(codes)))
        for k, (p, w) in enumerate(zip(self.parts, self.words, strict=True)):
            total += _distances(rest[:, p], w)[:, codes[:, k]]
        return np.sqrt(total)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all rows of ``y``."""
    return np.maximum((x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T, 0)


def _k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = x[np.sort(rng.permutation(len(x))[:k])]
    for _ in range(rounds):
        at = _distances(x, centres).argmin(1)
        sizes = np.bincount(at, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, at, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def near_duplicate_vectors(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
    sample_rows: int = SAMPLE_ROWS, recall: float = 0.999,
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them by their links.

    Returns one row per vector: the id, n_links (others linked directly),
    component_id (smallest id reachable, itself included) and kept (whether it
    is that id). Vectors that are null, empty or zero or hold null or
    non-finite components link with nothing; vectors of different length never
    link. Ids are unique integers; rows without one are left out. Other columns
    are ignored, and an empty table gives no rows.

    About ``recall`` of the vectors find all their links, as measured on 2048
    vectors that are compared with all others. With 1, or if fewer than 100 of
    these have links, every list that can hold a link is searched. A link found
    counts at both ends.
    The index is fitted on at most ``sample_rows`` distinct vectors of each
    length; every vector is indexed and searched. Equal vectors are searched
    once and counted as often as they occur.
    """
    v = F.col(vector_col).cast("array<double>")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.when(whole, v).alias("vector"))
    distinct = stored(
        rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "distinct"
    )
    found = None
    for width, count in sorted((r[0], r[1]) for r in distinct.groupBy(F.size("vector")).count().collect()):
        part = _linked(distinct.where(F.size("vector") == width), width, count, cosine, sample_rows, recall)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("root is not null"), "node", "root")
    return (
        rows.join(distinct.select("vector", "node"), "vector", "left")
        .join(totals, "node", "left")
        .join(components, "node", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "node", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def _needed_reach(distinct: DataFrame, index: ProductIndex, sample: np.ndarray, cosine: float, recall: float) -> float:
    """How far the borders of searched lists must lie for ``recall`` of the vectors of ``sample`` to keep all links."""
    reach = float(np.sqrt(2 - 2 * cosine))
    if recall >= 1:
        return reach
    borders = index.borders(sample)
    lists = borders.argmin(1)

    def furthest(batches):
        for batch in batches:
            x = _unit(batch.column("vector"))
            own = index.borders(x)
            at = own.argmin(1)
            similar = x @ sample.T
            rows, columns = np.nonzero((similar >= cosine) & (similar < 1 - 1e-12))
            # The one in the earlier list searches the list of the other.
            border = np.where(at[rows] <= lists[columns], own[rows, lists[columns]], borders[columns, at[rows]])
            needed = np.full(len(sample), -1.0)
            np.maximum.at(needed, columns, border)
            linked = np.flatnonzero(needed >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(linked, pa.int32()), pa.array(needed[linked])], ["vector", "border"])

    found = distinct.mapInArrow(furthest, "vector int, border double").groupBy("vector").agg(F.max("border").alias("border"))
    needed = np.sort([r["border"] for r in found.collect()])
    if len(needed) < LEAST_LINKED:
        return reach
    searched = min(reach, float(needed[int(np.ceil(recall * len(needed))) - 1]))
    log.info("lists are searched to %.3f of the full distance; %d vectors with links were measured", searched / reach, len(needed))
    return searched


def _linked(distinct: DataFrame, width: int, count: int, cosine: float, sample_rows: int, recall: float) -> DataFrame:
    """(node, links, root): links found for a node in one cell, and one link that spans them."""
    reach = float(np.sqrt(2 - 2 * cosine))
    sample = distinct.orderBy(F.xxhash64("node"), "node").limit(sample_rows).select("vector").toArrow()
    units = _unit(sample.column("vector").combine_chunks())
    index = ProductIndex.fit(units, int(np.clip(count**0.5 / 2, 1, 1024)))
    searched = _needed_reach(distinct, index, units[:PROBE_ROWS], cosine, recall)

    def place(batches):
        for batch in batches:
            x = _unit(batch.column("vector"))
            at, codes, error = index.encode(x)
            near = (index.borders(x) <= searched + 1e-9) & (np.arange(len(index.centres)) >= at[:, None])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node"), batch.column("copies"), pa.array([r.tobytes() for r in x], pa.binary()), pa.array(at, pa.int32()),
                    pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error), pa.array([np.flatnonzero(r) for r in near], pa.list_(pa.int32())),
                ],
                ["node", "copies", "unit", "list", "codes", "error", "probes"],
            )

    placed = stored(
        distinct.mapInArrow(place, "node long, copies long, unit binary, list int, codes binary, error double, probes array<int>"), "placed"
    )
    sizes = placed.groupBy("list").count().select("list", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("n_members"))
    asked = placed.select(F.explode("probes").alias("list")).groupBy("list").count()
    cells = F.broadcast(sizes.join(asked.select("list", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("n_queries")), "list"))
    members = (
        placed.join(cells, "list")
        .withColumn("m", F.pmod(F.xxhash64("node"), "n_members").cast("int"))
        .withColumn("q", F.explode(F.sequence(F.lit(0), F.col("n_queries") - 1)))
        .select("list", "m", "q", "node", "copies", "unit", "codes", "error")
    )
    queries = (
        placed.select(F.col("node").alias("asker"), F.col("copies").alias("weight"), F.col("list").alias("home"), F.col("unit").alias("wanted"), F.explode("probes").alias("list"))
        .join(cells, "list")
        .withColumn("q", F.pmod(F.xxhash64("asker"), "n_queries").cast("int"))
        .withColumn("m", F.explode(F.sequence(F.lit(0), F.col("n_members") - 1)))
        .select("list", "m", "q", "asker", "weight", "home", "wanted")
    )

    def compare(wanted: pa.Table, held: pa.Table) -> pa.Table:
        empty = pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        if not wanted.num_rows or not held.num_rows:
            return empty
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.float64).reshape(-1, width) for c in (wanted.column("wanted"), held.column("unit")))
        codes = np.frombuffer(b"".join(held.column("codes").to_pylist()), np.uint8).reshape(len(y), -1)
        far = index.lookup(x, held.column("list")[0].as_py(), codes)
        rows, columns = np.nonzero(far <= reach + held.column("error").to_numpy() + 1e-9)
        exact = np.concatenate([(x[rows[i : i + 65536]] * y[columns[i : i + 65536]]).sum(1) for i in range(0, len(rows), 65536)] or [np.empty(0)])
        close = exact >= cosine
        linked = np.zeros((len(x), len(y)), bool)
        linked[rows[close], columns[close]] = True
        a, b = wanted.column("asker").to_numpy(), held.column("node").to_numpy()
        links = linked @ held.column("copies").to_numpy()
        spans = spanning_links(linked, a, b)
        some = links > 0
        # Members of a list do not search the lists before it, so their ends of these links are counted here.
        earlier = wanted.column("home").to_numpy() != held.column("list")[0].as_py()
        back = np.where(earlier, wanted.column("weight").to_numpy(), 0) @ linked
        met = back > 0
        return pa.concat_tables([
            pa.table({"node": a[some], "links": links[some].astype(np.int64), "root": pa.nulls(int(some.sum()), pa.int64())}),
            pa.table({"node": b[met], "links": back[met].astype(np.int64), "root": pa.nulls(int(met.sum()), pa.int64())}),
            pa.table({"node": spans[:, 0], "links": np.zeros(len(spans), np.int64), "root": spans[:, 1]}),
        ])

    keys = ["list", "m", "q"]
    return queries.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(compare, "node long, links long, root long")


def spanning_links(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairs of nodes, fewer than rows and columns together, that connect what ``linked`` connects."""
    pairs, left = [np.empty((0, 2), np.int64)], linked.any(axis=1)
    for row in range(len(a)):
        if not left[row]:
            continue
        rows, columns = np.zeros(len(a), bool), np.zeros(len(b), bool)
        fresh = np.array([row])
        while len(fresh):
            rows[fresh] = True
            new = linked[fresh].any(axis=0) & ~columns
            columns |= new
            fresh = np.flatnonzero(linked[:, new].any(axis=1) & ~rows)
        left &= ~rows
        nodes = np.union1d(a[rows], b[columns])
        pairs.append(np.stack([nodes[1:], np.full(len(nodes) - 1, nodes[0])], 1))
    return np.concatenate(pairs)


def _unit(vectors: pa.Array) -> np.ndarray:
    """The rows of a list array scaled to length one."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, initial=0.0)[:, None]
    return x / np.sqrt((x**2).sum(1))[:, None]
