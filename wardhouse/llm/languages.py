"""Language of texts by a string kernel.

Two texts are as similar as the runs of one to three letters that both hold.
Instead of comparing all texts with each other, every text is compared with a
few landmark texts of each language (the Nyström method), and a ridge
regression on these similarities says for each language how well it fits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.sources.layers import stored

UNDETERMINED = "und"
SAMPLE_ROWS = 1024
LANDMARKS = 256
_NO_LETTERS = re.compile(r"[\W\d_]+")
_CHARACTER_BITS = 21
_SLICE = 1 << 20
_CELLS = 1 << 24


def letter_runs(text: str) -> Iterator[np.ndarray]:
    """Codes of all runs of one to three letters of a text, repeats included, in slices of bounded size.

    Upper case counts as lower case; what is no letter counts as one space,
    also before and after the text. A text without letters has none.
    """
    letters = f" {_NO_LETTERS.sub(' ', text.lower()).strip()} "
    if not any(map(str.isalpha, set(letters))):
        return
    for start in range(0, len(letters), _SLICE):
        one = np.frombuffer(letters[start : start + _SLICE + 2].encode("utf-32-le"), np.uint32).astype(np.int64)
        two = one[:-1] << _CHARACTER_BITS | one[1:]
        yield np.concatenate([one, two, two[:-1] << _CHARACTER_BITS | one[2:]])


@dataclass
class LandmarkKernel:
    """Similarity of texts to landmark texts.

    It is the number of different runs that both hold over the geometric mean
    of how many each holds, counting only runs that some landmark has.
    """

    runs: np.ndarray
    held: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[np.ndarray]) -> LandmarkKernel:
        """From the distinct runs of each landmark."""
        runs = np.unique(np.concatenate([np.empty(0, np.int64), *texts]))
        held = np.zeros((len(runs), len(texts)), np.float32)
        for i, own in enumerate(texts):
            held[np.searchsorted(runs, own), i] = 1 / np.sqrt(max(len(own), 1))
        return cls(runs, held)

    def similarities(self, texts: Sequence[Sequence[np.ndarray]]) -> np.ndarray:
        """One row for each text, given as slices of run codes, and one column for each landmark."""
        places = pd.Index(self.runs)
        step = max(1, _CELLS // max(len(self.runs), 1))
        rows = [np.zeros((0, self.held.shape[1]), np.float32)]
        for start in range(0, len(texts), step):
            part = texts[start : start + step]
            present = np.zeros((len(part), len(self.runs) + 1), np.float32)
            for row, slices in zip(present, part, strict=True):
                for codes in slices:
                    row[places.get_indexer(codes)] = 1
            present = present[:, :-1]  # the last place takes runs that no landmark has
            rows.append(present @ self.held / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1)))
        return np.concatenate(rows)


@dataclass
class LanguageModel:
    """A kernel, a column of coefficients for each language, and how common each language is."""

    languages: list[str]
    common: np.ndarray
    kernel: LandmarkKernel
    coefficients: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score from 0 to 1."""
        runs = [list(letter_runs(t or "")) for t in texts]
        near = self.kernel.similarities(runs)
        fits = near @ self.coefficients if len(self.languages) else np.zeros((len(texts), 1))
        # A text that is like no landmark gets the most common language.
        fits = np.where(near.any(1, keepdims=True), fits, self.common if len(self.languages) else 0)
        best = fits.argmax(1)
        known = [bool(r) and bool(self.languages) for r in runs]
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        return names, np.where(known, np.clip(fits.max(1), 0, 1), 0.0).astype(float)


def fit_languages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_rows: int = SAMPLE_ROWS, landmarks: int = LANDMARKS, penalty: float = 1e-4,
) -> LanguageModel:
    """Fit on about ``sample_rows`` documents of each language, drawn by hash of their id.

    Rows without language or without letters are left out. The ``landmarks``
    are shared out evenly among the languages. Without any usable row the model
    knows no language and finds every text undetermined.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    common = np.array([counts[x] for x in languages], float) / max(sum(counts.values()), 1)
    if not languages:
        return LanguageModel([], common, LandmarkKernel.of([]), np.zeros((0, 0)))

    rates = docs.sparkSession.createDataFrame([(i, x, min(1.0, sample_rows / counts[x])) for i, x in enumerate(languages)], "language int, lang string, rate double")
    at = F.xxhash64("id") / F.lit(2.0**64) + 0.5

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found = [np.unique(np.concatenate([np.empty(0, np.int64), *letter_runs(t)])) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("language"), part.column("at"), pa.array(found, pa.list_(pa.int64()))], ["language", "at", "runs"])

    drawn = labelled.withColumn("at", at).join(F.broadcast(rates), "lang").where("at < rate").select("language", "at", "text")
    sample = stored(drawn.mapInArrow(runs, "language int, at double, runs array<long>").where(F.size("runs") > 0), "language-sample")
    nearest = Window.partitionBy("language").orderBy("at", "runs")
    chosen = sample.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= max(1, landmarks // len(languages)))
    kernel = LandmarkKernel.of([np.array(r["runs"], np.int64) for r in chosen.orderBy("language", "n").select("runs").collect()])
    m, k = kernel.held.shape[1], len(languages)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((m, m + k))
        for batch in batches:
            near = kernel.similarities([[x.values.to_numpy()] for x in batch.column("runs")]).astype(float)
            belongs = np.eye(k)[batch.column("language").to_numpy()]
            total += near.T @ np.concatenate([near, belongs], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    total = np.zeros(m * (m + k))
    for place, value in sample.select("language", "runs").mapInArrow(sums, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
        total[place] = value
    total = total.reshape(m, m + k)
    among = kernel.similarities([[kernel.runs[kernel.held[:, i] > 0]] for i in range(m)])
    ridge = total[:, :m] + penalty * max(1, sample_rows) * (among + np.eye(m))
    return LanguageModel(languages, common, kernel, np.linalg.lstsq(ridge, total[:, m:], rcond=None)[0])


def predict_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, language, score) of every whole text; other columns are ignored.

    A text that is null or has no letter is ``und`` with score 0. Of languages
    that fit equally well the first by name is taken.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                names, scores = model.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "language", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, f"doc_id {docs.schema[id_col].dataType.simpleString()}, language string, score double"
    )
