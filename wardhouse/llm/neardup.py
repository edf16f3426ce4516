"""Near-duplicate documents by MinHash over word shingles.

Exact copies (equal shingle sets) are one node of the graph. Distinct sets are
sketched by one-permutation hashing with optimal densification, and sets that
agree in a band of the sketch meet in a bucket. A bucket links its members as
stars, to the member that shares the most buckets with others and to one drawn
by hash, so it costs a number of pairs in proportion to its size and not to
its square. Every candidate pair is confirmed on the full shingle sets. Where
the confirmed links leave a bucket in several components, its members are
joined on their rarest shingles: similar sets must share one of these, so every
link between the components is found without comparing all members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.components import connected_components
from wardhouse.llm.shingles import OnePermutationSketch, shingle_set
from wardhouse.sources.layers import stored

BANDS, ROWS = 32, 6
# Counters by which shingles are ordered from rare to frequent; shingles may share one.
COUNTERS = 1 << 18
# Sets meet only if their sizes fall into the same band; each band is larger than the last by this factor.
SIZE_STEP = 1.12


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns one row per document: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether it
    is that smallest id). Ids are integers and unique; rows with a null id are
    left out. Texts that are null or hold no word have no shingles and no link.
    A text with fewer words than a shingle counts as one shingle. Other columns
    are ignored. An empty table gives no rows.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    sketches = stored(_sketches(texts, shingle_words), "sketches")
    sets = stored(
        sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")),
        "sets",
    )
    members = stored(_shared_buckets(sets), "buckets")
    shingles = stored(_full_sets(texts, members, shingle_words), "shingles")
    pairs = stored(_stars(members), "pairs")
    components = stored(connected_components(_confirmed(pairs, shingles, similarity)), "components")
    links = _confirmed(_across_components(members, components, shingles, similarity), shingles, similarity)
    components = connected_components(links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(sets.select("set_key", "node"), "set_key", "left")
        .join(components, "node", "left")
        .select(
            F.col("doc_id").alias(id_col),
            "n_shingles",
            F.coalesce("component", "node", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def _sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    sketch = OnePermutationSketch(BANDS, ROWS)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                hashes = shingle_set(text.as_py() or b"", shingle_words)
                sizes.append(len(hashes))
                keys.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
                bands.append(sketch.band_keys(hashes).view(np.int64) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return texts.mapInArrow(rows, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """(bucket, node, size) of every bucket that holds more than one node."""
    entries = sets.select("node", F.explode("bands").alias("bucket"))
    return entries.join(entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket")


def _stars(members: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of nodes to compare; b is the centre of a star."""
    ranked = members.join(members.groupBy("node").agg(F.sum("size").alias("weight")), "node")
    centres = ranked.groupBy("bucket").agg(
        F.max(F.struct("weight", (-F.col("node")).alias("order"), "node")).getField("node").alias("central"),
        F.min(F.struct(F.xxhash64("bucket", "node").alias("order"), "node")).getField("node").alias("drawn"),
    )
    return (
        members.join(centres, "bucket")
        .select(F.col("node").alias("a"), F.explode(F.array("central", "drawn")).alias("b"))
        .where("a != b")
        .distinct()
    )


def _across_components(members: DataFrame, components: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different components that can be similar enough, among members of buckets in several components.

    With shingles in one order for all sets, the first one that two sets share
    leaves each of them enough shingles for the overlap that they need.
    """
    # The two centres of a bucket of two leave no pair to compare.
    labelled = members.where("size > 2").join(components, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    labelled = stored(labelled, "labelled")
    parted = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    nodes = labelled.join(parted, "bucket", "left_semi").select("node", "component").distinct()
    first = stored(_rarest(shingles.join(nodes, "node"), _frequencies(shingles), similarity), "rarest")
    return stored(candidates(first, similarity), "pairs")


def candidates(first: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (a, b) of different components that meet on one of their rarest shingles and can be similar enough.

    ``first`` has node, component, size, place and shingle, with places from 0
    in an order of shingles that is the same for all sets. The smaller set of a
    pair needs a larger part of its own, so fewer of its shingles count. Texts
    that only share a template therefore rarely meet on it, and those that do
    meet only sets of a fitting size.
    """
    # One side of a pair is always outside the largest component of a shingle, so that one is never joined with itself.
    shared = (
        first.groupBy("shingle", "component").count()
        .groupBy("shingle").agg(F.count("*").alias("parts"), F.max(F.struct("count", "component")).getField("component").alias("largest"))
        .where("parts > 1").select("shingle", "largest")
    )
    first = stored(first.join(shared, "shingle").withColumn("outside", F.expr("component != largest")), "shared")
    percent = round(100 * similarity)
    # The other set can be no larger than this if the two share nothing before the shingle.
    first = first.withColumn("limit", F.expr(f"(100 + {percent}) * (size - place) div {percent} - size"))
    band = lambda size: F.floor(F.log(size) / F.lit(np.log(SIZE_STEP)))
    smaller = first.where("limit >= size").withColumn("band", band(F.col("size"))).alias("y")
    least, most = F.expr(f"ceil({percent} * size / 100)"), F.least("size", "limit")
    larger = (
        first.where(least <= most).withColumn("band", F.explode(F.sequence(band(least), band(most))))
        .withColumn("other_outside", F.explode(F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
        .alias("x")
    )
    met = F.expr("x.shingle = y.shingle and x.band = y.band and x.other_outside = y.outside")
    once = F.expr("x.component != y.component and (x.size > y.size or x.size = y.size and x.node < y.node)")
    pairs = larger.join(smaller, met & once & F.expr("y.size <= x.limit and x.size <= y.limit"))
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def _frequencies(shingles: DataFrame) -> np.ndarray:
    """How many sets hold a shingle of each counter."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for hashes in batch.column("hashes"):
                np.add.at(counts, np.frombuffer(hashes.as_py(), np.uint64) % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())], ["counter", "n"])

    found = shingles.select("hashes").mapInArrow(rows, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    return counts


def _rarest(sets: DataFrame, frequencies: np.ndarray, similarity: float) -> DataFrame:
    """(node, component, size, place, shingle) of the rarest shingles, one of which a similar set must hold."""
    percent = round(100 * similarity)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for hashes in batch.column("hashes"):
                hashes = np.frombuffer(hashes.as_py(), np.uint64)
                order = np.lexsort((hashes, frequencies[hashes % np.uint64(COUNTERS)]))
                found.append(hashes[order[: len(hashes) - -(-percent * len(hashes) // 100) + 1]].view(np.int64))
            taken = np.array([len(f) for f in found], np.int64)
            columns = [np.repeat(batch.column(c).to_numpy(), taken) for c in ("node", "component")]
            sizes = np.repeat(np.array([len(h.as_py()) // 8 for h in batch.column("hashes")], np.int32), taken)
            places = np.concatenate([np.arange(n, dtype=np.int32) for n in taken] or [np.empty(0, np.int32)])
            values = np.concatenate(found or [np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, sizes, places, values)], ["node", "component", "size", "place", "shingle"])

    return sets.select("node", "component", "hashes").mapInArrow(rows, "node long, component long, size int, place int, shingle long")


def _full_sets(texts: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """(node, hashes) with the full shingle set of every node in ``members``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), shingle_words).tobytes() for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["node", "hashes"])

    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    # Any share of the texts may have candidates, so the list is never sent to every task. Only it is held in memory, no texts are sorted.
    return texts.join(nodes.hint("shuffle_hash"), "doc_id", "left_semi").mapInArrow(rows, "node long, hashes binary")


def _confirmed(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    percent = round(100 * similarity)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(shingles.select(F.col("node").alias("a"), F.col("hashes").alias("left")), "a")
        .join(shingles.select(F.col("node").alias("b"), F.col("hashes").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(similar, "a long, b long")
    )
