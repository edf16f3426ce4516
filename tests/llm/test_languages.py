"""Language of texts: kernel values by hand, and held-out accuracy on made-up languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wardhouse.llm import languages
from wardhouse.llm.languages import LandmarkKernel, fit_languages, letter_runs, predict_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "no"], "bb": ["sch", "ung", "ber", "ich", "auf"], "cc": ["né", "oux", "ell", "ique", "ça"]}
COLUMNS = "doc_id long, text string, lang string, language string, score string"


def made_up_text(lang: str, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60)))


def runs_of(text: str) -> set[str]:
    letters = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
    return {letters[i : i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1)}


def test_kernel_counts_common_runs():
    texts = ["The cat, the hat.", "A CAT 12 sat", "no", "été à Noël"]
    codes = [np.unique(np.concatenate(list(letter_runs(t)))) for t in texts]
    assert [len(c) for c in codes] == [len(runs_of(t)) for t in texts]
    near = LandmarkKernel.of(codes).similarities([list(letter_runs(t)) for t in texts])
    want = [[len(runs_of(a) & runs_of(b)) / np.sqrt(len(runs_of(a)) * len(runs_of(b))) for b in texts] for a in texts]
    assert near == pytest.approx(np.array(want), abs=1e-6)


def test_long_texts_are_read_in_slices(monkeypatch):
    text = made_up_text("cc", 1) * 3
    whole = np.unique(np.concatenate(list(letter_runs(text))))
    monkeypatch.setattr(languages, "_SLICE", 7)
    assert np.array_equal(np.unique(np.concatenate(list(letter_runs(text)))), whole)


def test_languages_of_unseen_texts(spark):
    learned = [(i, made_up_text(x, i), x, "clash", "clash") for i, x in enumerate(list(SYLLABLES) * 60)]
    learned += [(900, None, "aa", None, None), (901, "123 !", "bb", None, None), (902, "lomita", None, None, None)]
    model = fit_languages(spark.createDataFrame(learned, COLUMNS), landmarks=30)
    unseen = [(i, made_up_text(x, 10_000 + i), None, x, None) for i, x in enumerate(list(SYLLABLES) * 40)]
    odd = [(500, None), (501, ""), (502, "42 -- 7"), (503, "日本"), (504, made_up_text("bb", 3) * 2000)]
    found = {r["doc_id"]: r for r in predict_languages(spark.createDataFrame(unseen + [(i, t, None, None, None) for i, t in odd], COLUMNS), model).collect()}
    assert np.mean([found[i]["language"] == x for i, _, _, x, _ in unseen]) > 0.98
    assert [found[i]["language"] for i in (500, 501, 502)] == ["und"] * 3 and found[500]["score"] == 0
    assert found[503]["language"] in SYLLABLES and found[504]["language"] == "bb"
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_without_labels_every_language_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None)], COLUMNS)
    assert predict_languages(docs, fit_languages(docs)).first()["language"] == "und"
    assert predict_languages(docs.limit(0), fit_languages(docs.limit(0))).count() == 0
