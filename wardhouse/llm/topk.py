"""Exact search for the vectors with the largest inner products, by pivot tables.

Distances of every vector to a few dozen pivots are worked out once. By the
triangle inequality the largest difference between the pivot distances of two
vectors is a lower bound of their distance, and so an upper bound of their
inner product. Candidates are evaluated in the order of that bound until no
bound can reach the results found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.sources.layers import stored

BLOCK_ROWS = 2048
PIVOTS = 32
# Candidate blocks that meet in one lane once there are enough lanes for all tasks.
LANE_BLOCKS = 16
MIN_LANES = 32
_BLOCK = "size int, width int, ids binary, vectors binary, to_pivots binary"


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    k: int = 10,
) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each query row.

    ``vector_col`` holds whole numbers (``array<long>``) and ``is_query`` marks
    the rows to search for. Returns query_id, rank (from 1), ``id_col`` and
    score; ties go to the smaller id, and a query with fewer than ``k`` others
    gets them all. A null vector, a vector with a null component and a row with
    a null id take no part; vectors are only compared with those of their own
    length. Scores must fit 64 bits. An empty table gives no rows.

    Queries and candidates are packed into blocks, and each pair of blocks is
    one row of work. Candidate blocks are dealt to lanes, and each lane gets
    its own copy of the query blocks through a shuffle, so neither side is ever
    gathered in one place.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), is_query.alias("is_query")
    ).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))
    pivots = [np.array(r["vector"], np.float64) for r in rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]
    pack = _packer(pivots)
    candidates = stored(rows.select("id", "vector").mapInArrow(pack, _BLOCK), "candidates")
    queries = stored(rows.where("is_query").select("id", "vector").mapInArrow(pack, _BLOCK), "queries")
    blocks = candidates.count()
    lanes = max(1, min(blocks, max(MIN_LANES, blocks // LANE_BLOCKS)))
    spread = queries.select("width", *[F.col(c).alias(f"q_{c}") for c in ("size", "ids", "vectors", "to_pivots")]).withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long")))
    )
    # The stored queries look small enough to broadcast, but their copies for all lanes are not.
    work = spread.join(candidates.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes))).hint("merge"), ["width", "lane"])
    found = work.drop("lane").mapInArrow(_searcher(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _packer(pivots: list[np.ndarray]):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            lists = batch.column("vector")
            widths = np.diff(lists.offsets.to_numpy())
            values, starts = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1]
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                near = [p for p in pivots if len(p) == width]
                for part in np.split(at, range(BLOCK_ROWS, len(at), BLOCK_ROWS)):
                    x = values[starts[part][:, None] + np.arange(width)].astype(np.int64)
                    far = np.stack([np.sqrt(((x - p) ** 2).sum(1)) for p in near], 1) if near else np.zeros((len(x), 0))
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array([len(x)], pa.int32()), "width": pa.array([width], pa.int32()),
                        "ids": [ids[part].astype(np.int64).tobytes()], "vectors": [x.tobytes()], "to_pivots": [far.tobytes()],
                    })

    return pack


def _searcher(k: int):
    def read(row: dict, prefix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = row[f"{prefix}size"]
        return (
            np.frombuffer(row[f"{prefix}ids"], np.int64),
            np.frombuffer(row[f"{prefix}vectors"], np.int64).reshape(n, -1),
            np.frombuffer(row[f"{prefix}to_pivots"], np.float64).reshape(n, -1),
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = search_block(*read(row, "q_"), *read(row, ""), k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["query_id", "id", "score"])

    return search


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, query_pivots: np.ndarray,
    ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int, step: int = 128,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, ids and scores of each query's best ``k`` within one block of candidates."""
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    out: tuple[list, list, list] = ([], [], [])
    for query_id, query, to_pivots in zip(query_ids, queries, query_pivots, strict=True):
        apart = np.abs(pivots - to_pivots).max(axis=1, initial=0.0)
        # One is added for rounding; scores are whole numbers.
        bound = (squares + (query.astype(np.float64) ** 2).sum() - apart**2) / 2 * (1 + 1e-12) + 1
        order = np.argsort(-bound)
        order = order[ids[order] != query_id]
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, len(order), step):
            part = order[start : start + step]
            if len(best) == k and bound[part[0]] < best[-1]:
                break
            best_ids, best = np.append(best_ids, ids[part]), np.append(best, vectors[part] @ query)
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        for column, values in zip(out, (np.full(len(best), query_id), best_ids, best), strict=True):
            column.append(values)
    return tuple(np.concatenate(c) if c else np.empty(0, np.int64) for c in out)
