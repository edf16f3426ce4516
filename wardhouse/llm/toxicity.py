"""Toxicity by a factorization machine over hashed terms.

Terms are the lower-case words of a text and their beginnings, so inflected
forms share a term. Beside a weight for each term the model has a short vector
for each, and two terms that occur together add the product of their vectors:
an insult next to the mention of a group can count for more than both alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.sources.layers import stored

SAMPLE_ROWS = 12_288
MAX_TERMS = 512
# The terms among which pairs are searched, and the evidence that a pair needs (a likelihood ratio, as squared deviations).
PAIR_TERMS, PAIR_EVIDENCE = 2048, 36.0
_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (3, 4, 5, 6)
_CACHED_WORDS = 200_000


def word_terms(word: str) -> set[int]:
    """Hashed terms of one lower-case word: the word and its beginnings."""
    return {zlib.crc32(f"{word}$".encode())} | {zlib.crc32(word[:k].encode()) for k in _PREFIXES if len(word) >= k}


@dataclass
class FactorizationMachine:
    """Bias, weights and interaction vectors of the selected terms."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, x: np.ndarray, y: np.ndarray, *, rank: int = 4, rounds: int = 250, penalty: float = 2e-4, rate: float = 0.05) -> FactorizationMachine:
        """Minimise the logistic loss over rows ``x`` (documents x terms, 0 or 1) by Adam."""
        rng = np.random.default_rng(0)
        n, d = max(len(x), 1), x.shape[1]
        theta = np.concatenate([np.zeros((1, 1 + rank)), np.column_stack([np.zeros(d), rng.normal(0, 0.01, (d, rank))])]).astype(np.float32)
        theta[0, 0] = np.log((y.sum() + 1) / (n - y.sum() + 1))
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        for t in range(1, rounds + 1 if len(x) and d else 1):
            w, v = theta[1:, 0], theta[1:, 1:]
            mixed = x @ v
            z = theta[0, 0] + x @ w + ((mixed**2).sum(1) - x @ (v**2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y).astype(np.float32) / n
            to_terms = x.T @ error
            gradient = np.zeros_like(theta)
            gradient[0, 0] = error.sum()
            gradient[1:, 0] = to_terms + penalty * w
            gradient[1:, 1:] = x.T @ (error[:, None] * mixed) - v * to_terms[:, None] + penalty * v
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient**2
            theta -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
        return cls(terms, float(theta[0, 0]), theta[1:, 0].astype(float), theta[1:, 1:].astype(float))

    def score(self, present: np.ndarray) -> float:
        """Probability for a text that has the terms at these positions."""
        v = self.factors[present]
        z = self.bias + self.weights[present].sum() + ((v.sum(0) ** 2).sum() - (v**2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))

    def loss(self, x: np.ndarray, y: np.ndarray) -> float:
        """Mean logistic loss over rows ``x`` (documents x terms, 0 or 1)."""
        scores = np.clip([self.score(np.flatnonzero(row)) for row in x], 1e-9, 1 - 1e-9)
        return float(-np.mean(np.where(y == 1, np.log(scores), np.log(1 - scores))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS, max_terms: int = MAX_TERMS) -> FactorizationMachine:
    """Fit on at most ``sample_rows`` rows of ``labels`` (doc_id, ``label_col`` 0 or 1), drawn by hash.

    Two groups of at most ``max_terms`` terms enter the model: those that depart
    most from the general rate of toxic documents, and those of pairs that are
    toxic together far more often than either term is, however harmless each is
    alone. Pairs are searched among the ``PAIR_TERMS`` terms that most toxic
    texts of the sample hold, and enter only if they lower the loss on a fifth of
    the sample that is left out for this choice. Other labels and nulls are left out; without
    labels the score is one half everywhere. Null texts count as empty.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).cast("int").alias("label"))
    drawn = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(set().union(*map(word_terms, set(_WORD.findall((t or "").lower()))))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "label", "terms"])

    sample = stored(docs.select("doc_id", "text").join(drawn, "doc_id").repartition("doc_id").mapInArrow(terms, "doc_id long, label int, terms array<long>"), "terms")
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    rate = (toxic + 1) / (n + 2)
    departs = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    counts = stored(
        sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where("n >= 4"),
        "term-counts",
    )
    alone = _terms(counts.withColumn("z", departs).where(F.abs("z") >= 5).orderBy(F.desc(F.abs("z")), "term").limit(max_terms))
    common = _terms(counts.where((F.col("toxic") >= 4) & (F.col("n") < n)).orderBy(F.desc("toxic"), "term").limit(PAIR_TERMS))
    together = common[_interacting(*_positions(sample, common), len(common), max_terms)]
    chosen = np.union1d(alone, together)
    rows, y = _positions(sample, chosen)
    x = np.zeros((len(rows), len(chosen)), np.float32)
    for i, present in enumerate(rows):
        x[i, present] = 1
    plain = np.isin(chosen, alone)
    if not plain.all():
        out = np.arange(len(y)) % 5 == 0
        loss = lambda used: FactorizationMachine.fit(chosen[used], x[~out][:, used], y[~out]).loss(x[out][:, used], y[out])
        if loss(plain) <= loss(np.ones_like(plain)):
            chosen, x = alone, x[:, plain]
    return FactorizationMachine.fit(chosen, x, y)


def _terms(selected: DataFrame) -> np.ndarray:
    return np.sort(selected.select("term").toArrow().column("term").to_numpy().astype(np.int64))


def _positions(sample: DataFrame, terms: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For each row of the sample, the places in ``terms`` that it holds, and its label."""
    held = F.array_intersect("terms", F.lit(terms.tolist()).cast("array<long>"))
    rows = sample.orderBy("doc_id").select("label", held.alias("terms")).toArrow()
    return [np.searchsorted(terms, r.values.to_numpy()) for r in rows.column("terms")], rows.column("label").to_numpy().astype(np.float32)


def _interacting(rows: list[np.ndarray], y: np.ndarray, size: int, most: int) -> np.ndarray:
    """Places of at most ``most`` terms whose pairs are toxic far more often than the two terms are."""
    both, toxic = np.zeros((size, size), np.float32), np.zeros((size, size), np.float32)
    for start in range(0, len(rows), 1024):
        block = np.zeros((min(1024, len(rows) - start), size), np.float32)
        for i, present in enumerate(rows[start : start + 1024]):
            block[i, present] = 1
        both += block.T @ block
        of_toxic = block[y[start : start + 1024] == 1]
        toxic += of_toxic.T @ of_toxic
    rates = (toxic.diagonal() + 0.5) / (both.diagonal() + 1)
    strongest = np.zeros(size)
    for i in range(size):
        n, k, expected = both[i].astype(float), toxic[i].astype(float), np.maximum(rates, rates[i])
        share = k / np.maximum(n, 1)
        evidence = 2 * (k * np.log(np.maximum(share, 1e-9) / expected) + (n - k) * np.log(np.maximum(1 - share, 1e-9) / (1 - expected)))
        strongest[i] = np.max(evidence, where=share > expected, initial=0)
    order = np.lexsort((np.arange(size), -strongest))[:most]
    return order[strongest[order] >= PAIR_EVIDENCE]


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every whole text; a null text counts as empty. Other columns are ignored."""
    places = {int(t): i for i, t in enumerate(model.terms)}

    class Known(dict):
        """Positions of a word's terms, kept for as many words as fit."""

        def __missing__(self, word: str) -> tuple[int, ...]:
            found = tuple(places[t] for t in word_terms(word) if t in places)
            if len(self) < _CACHED_WORDS:
                self[word] = found
            return found

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known()
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                words = set(_WORD.findall((text.as_py() or "").lower()))
                scores.append(model.score(np.array(sorted({p for w in words for p in known[w]}), np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double"
    )
