"""Document quality by a regularised quadratic discriminant.

Each class of labelled documents is a normal distribution of transformed text
statistics. Its covariance is shrunk towards the spread of all documents, so
it stays invertible with few labels, and is kept as a Cholesky factor. The
score is the probability that follows from the two log densities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "words", "word_length", "capitals", "digits", "stops", "bars", "bangs", "other_marks",
    "lines_per_word", "distinct_words", "repeats_in_row", "repeated_lines", "short_words", "top_word",
)
_BYTES = np.arange(256)
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_SPACES = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_STOPS = np.isin(_BYTES, list(b".,;:?'\"-"))
_LETTERS = _CAPITALS | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_OTHER = ~(_LETTERS | _DIGITS | _SPACES | _STOPS | np.isin(_BYTES, list(b"|!")))


def text_statistics(text: bytes) -> np.ndarray:
    """The transformed statistics of a whole UTF-8 text; an empty text has them too."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.lower().split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    marks = max(1, int(counts[~_SPACES].sum()))
    n = max(1, len(words))
    often = Counter(words)
    share = lambda part, whole: np.log((part + 0.5) / (whole + 20))
    return np.array([
        np.log1p(len(words)),
        np.log((marks + 1) / (n + 1)),
        share(counts[_CAPITALS].sum(), marks), share(counts[_DIGITS].sum(), marks), share(counts[_STOPS].sum(), marks),
        share(counts[ord("|")], marks), share(counts[ord("!")], marks), share(counts[_OTHER].sum(), marks),
        share(len(lines), n),
        np.log(len(often) + 1) - 0.8 * np.log(n + 1),
        share(sum(map(bytes.__eq__, words, words[1:])), n),
        share(len(lines) - len(set(lines)), len(lines)),
        share(sum(len(w) <= 3 for w in often.elements()), n),
        share(max(often.values(), default=0), n),
    ])


@dataclass
class QuadraticDiscriminant:
    """Log priors, means and Cholesky factors of the precision of the classes 0 and 1."""

    log_prior: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> QuadraticDiscriminant:
        """From the number, sum and summed outer products of each class's statistics."""
        d = sums.shape[1]
        total = max(counts.sum(), 1)
        mean = sums.sum(0) / total
        pooled = np.diag(np.maximum(np.diag(products.sum(0) / total - np.outer(mean, mean)), 1e-3))
        means, whiten, log_det = [], [], []
        for n, s, p in zip(counts, sums, products, strict=True):
            m = s / n if n else mean
            spread = p / n - np.outer(m, m) if n else pooled
            weight = max(shrinkage, min(1.0, d / (n + 1)))
            factor = np.linalg.cholesky((1 - weight) * spread + weight * pooled)
            means.append(m)
            whiten.append(np.linalg.inv(factor))
            log_det.append(2 * np.log(np.diag(factor)).sum())
        return cls(np.log((counts + 1) / (total + 2)), np.array(means), np.array(whiten), np.array(log_det))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [
            p - (((x - m) @ w.T) ** 2).sum(1) / 2 - det / 2
            for p, m, w, det in zip(self.log_prior, self.means, self.whiten, self.log_det, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def document_statistics(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, statistics) of every whole text; a null text counts as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(t.as_py() or b"") for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, f"doc_id {docs.schema[id_col].dataType.simpleString()}, statistics array<double>"
    )


def fit_quality(statistics: DataFrame, labels: DataFrame, *, label_col: str = "quality", shrinkage: float = 0.02) -> QuadraticDiscriminant:
    """Fit on every row of ``labels`` (doc_id, ``label_col`` 0 or 1) that has statistics.

    Other labels and nulls are left out. A class without labels takes the
    distribution of all labelled documents; without any label every document
    scores one half. Only sums cross the network.
    """
    d = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = np.array(batch.column("statistics").to_pylist()).reshape(-1, d)
            for k in (0, 1):
                own = x[batch.column("label").to_numpy() == k]
                total[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    known = labels.where(F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).cast("int").alias("label"))
    rows = statistics.join(known, "doc_id").select("statistics", "label").mapInArrow(sums, "at int, value double")
    total = np.zeros(2 * (1 + d + d * d))
    for at, value in rows.groupBy("at").agg(F.sum("value")).collect():
        total[at] = value
    total = total.reshape(2, -1)
    return QuadraticDiscriminant.fit(total[:, 0], total[:, 1 : 1 + d], total[:, 1 + d :].reshape(2, d, d), shrinkage)


def quality_scores(statistics: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """(doc_id, score) with the probability from 0 to 1 that a document is good."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("statistics").to_pylist()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return statistics.mapInArrow(rows, f"doc_id {statistics.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QuadraticDiscriminant, *, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``least`` or more."""
    at = docs.columns.index(text_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([text_statistics(t.as_py() or b"") for t in batch.column(at).cast(pa.binary())]).reshape(-1, len(STATISTICS))
            yield batch.filter(pa.array(model.score(x) >= least))

    return docs.mapInArrow(rows, docs.schema)
