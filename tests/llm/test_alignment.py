"""Token alignment against whole texts cut by the tokenizers themselves."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wardhouse.llm.alignment import TokenAligner, _parts, align_distinct, align_documents, tokenizer_files

TEXTS = [
    None, "", " ", "one", "Don't  stop: 12,345 words!\n\n\tnaïve café 日本語 😀", "Don't  stop: 12,345 words!\n\n\tnaïve café 日本語 😀",
    " leading and trailing ", "a ▁ b", "<|endoftext|> <s> </s> <unk> <0x41>", "x" * 5000 + " y", "the cat\x85 the cat \x1c the ﬁn\0", "the cat the cat it's 's",
]


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_files()


def plain_alignment(aligner: TokenAligner, whole: Tokenizer, text: str | None):
    """Ids and links of a whole text at once."""
    first = whole.encode(f" {text or ''}", add_special_tokens=False).ids
    second = aligner.second(text or "")
    parts = [[own[i] for i in ids] for own, ids in zip(aligner.bytes_of, (first, second), strict=True)]
    if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
        return [], [], []
    ends = []
    for ids, cut in zip((first, second), parts, strict=True):
        at, own = 0, {}
        for i, t in zip(ids, cut, strict=True):
            at += len(t)
            own[at] = i
        ends.append(own)
    common = sorted(ends[0].keys() & ends[1].keys())
    groups, low = [], 0
    for end in common:
        inside = [[i for e, i in own.items() if low < e <= end] for own in ends]
        groups.append("|".join(",".join(map(str, ids)) for ids in inside))
        low = end
    return list(ends[0].values()), list(ends[1].values()), [(ends[0][e], ends[1][e]) for e in common], ";".join(groups)


def test_alignment_equals_whole_texts(spark, files):
    aligner = TokenAligner(*files)
    whole = Tokenizer.from_str(files[0])
    whole.encode_special_tokens = True
    plain = [plain_alignment(aligner, whole, t) for t in TEXTS]
    counts = Counter(link for _, _, links, *_ in plain for link in links)
    highest = {b: max(n for (_, x), n in counts.items() if x == b) for _, b in counts}
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, links int, groups string")
    found = align_documents(docs, files).orderBy("doc_id").collect()
    assert len(found) == len(TEXTS)
    for row, (first, second, links, *groups) in zip(found, plain, strict=True):
        best = sum(counts[x] == highest[x[1]] for x in links)
        assert tuple(row)[1:] == (len(first), len(second), len(links), len(links), best, sum(counts[x] for x in links), groups[0] if groups else "")
    assert found[7]["n_first"] == 0 and found[3]["n_first"] > 0


def test_no_documents(spark, files):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), files).count() == 0


def test_a_text_stores_each_linked_pair_once(spark, files):
    # Together the texts are longer than what is worked on at once.
    docs = spark.createDataFrame([(f"{i} " + "the cat " * 8000,) for i in range(40)], "text string").coalesce(1)
    pairs = TokenAligner(*files).pairs
    found = align_distinct(docs, files, pairs).select("n_groups", "links", "times").collect()
    assert len(found) == 40
    for n_groups, links, times in found:
        assert len(set(links)) == len(links) == len(times) < 10
        assert sum(times) == n_groups > 16_000 and max(links) < len(pairs)


def test_batches_are_cut_by_size():
    batch = pa.RecordBatch.from_pydict({"row": [0, 1, 2, 3, 4, 5]})
    cut = lambda sizes, most: [p.column("row").to_pylist() for p in _parts(batch.slice(0, len(sizes)), np.array(sizes, np.int32), most)]
    assert cut([3, 3, 3, 50, 1, 1], 10) == [[0, 1, 2], [3], [4, 5]]
    assert cut([0, 0, 0, 0, 0, 0], 10) == [[0, 1, 2, 3, 4, 5]]
    assert cut([20, 20, 20], 10) == [[0], [1], [2]]
    assert cut([], 10) == []
