"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut a text into runs of bytes. Where a token of the first and
one of the second end at the same byte, the two are linked, and the tokens
between two such places form a group. How often two ids are linked in a whole
corpus tells which id of one vocabulary stands for which id of the other.

Each distinct text is cut and aligned once, however often it occurs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from wardhouse.sources.layers import stored

# Neither tokenizer has a token that reaches over a single space from one word to the next.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# How byte-level BPE vocabularies of this kind cut a text into words before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_ID_BITS = 32
_CACHED_WORDS = 200_000
_LONG_WORD = 1000
_WORDS = 4096
# Bytes of text, and different linked pairs, that are worked on at once.
_TEXT_BYTES = 1 << 20
_PAIRS = 1 << 18


def byte_letters() -> dict[str, int]:
    """The character by which a byte-level vocabulary writes each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenAligner:
    """A byte-level BPE tokenizer (first) and a SentencePiece tokenizer (second).

    Both see a text with a space before it and without special tokens. Each
    different word is cut and aligned once, many words in one call.
    """

    def __init__(self, first: str, second: bytes, pairs: np.ndarray | None = None):
        """From the text of a tokenizer file, numbered in the order of its merges, and the content of a piece model.

        ``pairs`` of an aligner of the same files saves looking for them again.
        """
        letters = byte_letters()
        vocabulary = json.loads(first)["model"]["vocab"]
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if letters.keys() >= set(t)}
        self.first = Encoding("first", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        second_model = SentencePieceProcessor(model_proto=second)
        self.second = second_model.encode
        pieces = map(second_model.id_to_piece, range(second_model.get_piece_size()))
        self.bytes_of = (
            [b""] * (max(ranks.values()) + 1),
            [bytes([int(b[1], 16)]) if (b := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces],
        )
        for t, i in ranks.items():
            self.bytes_of[0][i] = t
        self.lengths = [np.array([len(t) for t in own]) for own in self.bytes_of]
        # Every id as text, followed by the sign for another of its side, or for the last of its group.
        self.inner = [np.array([f"{i}," for i in range(len(own))], object) for own in self.bytes_of]
        self.last = [np.array([f"{i}{end}" for i in range(len(own))], object) for own, end in zip(self.bytes_of, "|;", strict=True)]
        self.digits = [np.array([len(t) for t in own]) for own in self.inner]
        self.pairs = self._possible_pairs() if pairs is None else pairs
        self._forget()

    def _possible_pairs(self) -> np.ndarray:
        """All pairs of ids that can be linked, sorted, the first id in the upper 32 bits.

        Of two tokens that end together the bytes of one are the end of the
        other's. So there are at most as many pairs as both vocabularies have
        bytes (if no two ids have the same), whatever the corpus.
        """
        first, second = ids = ({}, {})
        for own, found in zip(self.bytes_of, ids, strict=True):
            for i, t in enumerate(own):
                if t:
                    found.setdefault(t, []).append(i)
        pairs = [a << _ID_BITS | b for t, own in first.items() for k in range(len(t)) for b in second.get(t[k:], ()) for a in own]
        pairs += [a << _ID_BITS | b for t, own in second.items() for k in range(1, len(t)) for a in first.get(t[k:], ()) for b in own]
        return np.sort(np.array(pairs, np.int64))

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts = np.zeros((0, 3), np.int64)
        self.links = np.empty(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        """Cut and align words that have not been met."""
        plain, odd = [], []
        for w in words:
            (plain if w and w == w.strip() else odd).append(w)
        parts = [plain[i : i + _WORDS] for i in range(0, len(plain), _WORDS)] + [[w] for w in odd]
        found = []
        while parts:
            part = parts.pop()
            aligned = self._align(part)
            if aligned is None and len(part) > 1:  # only the words that are not given back have no tokens
                parts += [part[: len(part) // 2], part[len(part) // 2 :]]
                continue
            self.places.update(zip(part, range(len(self.groups), len(self.groups) + len(part)), strict=True))
            groups, counts, links = aligned or ([None], np.zeros((1, 3), np.int64), np.empty(0, np.int32))
            self.groups += groups
            found.append((counts, links))
        self.counts = np.concatenate([self.counts, *(c for c, _ in found)])
        self.links = np.concatenate([self.links, *(x for _, x in found)])
        self.starts = np.cumsum(self.counts[:, 2]) - self.counts[:, 2]

    def _align(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray] | None:
        """Groups, counts and links of words that follow each other, or None if their text is not given back."""
        text = " ".join(words)
        whole = f" {text}".encode()
        found = self.first(f" {text}"), self.second(text)
        if any(b"".join(map(own.__getitem__, i)) != whole for own, i in zip(self.bytes_of, found, strict=True)):
            return None
        ids = [np.array(i, np.int64) for i in found]
        ends = [np.cumsum(own[i]) for own, i in zip(self.lengths, ids, strict=True)]
        word_ends = np.cumsum(pc.binary_length(pa.array(words)).to_numpy() + 1, dtype=np.int64)
        common = np.intersect1d(*ends, assume_unique=True)
        ends_group = [np.searchsorted(e, common) for e in ends]
        links = np.searchsorted(self.pairs, ids[0][ends_group[0]] << _ID_BITS | ids[1][ends_group[1]]).astype(np.int32)
        counts = np.column_stack([np.diff(np.searchsorted(e, word_ends, "right"), prepend=0) for e in (*ends, common)])
        # The ids of a group's first side stand before those of its second side.
        names = np.empty(sum(map(len, ids)), object)
        for side, other in ((0, 1), (1, 0)):
            group = np.searchsorted(common, ends[side])
            before = np.append(0, ends_group[other] + 1)[group + side]
            own = self.inner[side][ids[side]]
            own[ends_group[side]] = self.last[side][ids[side][ends_group[side]]]
            names[np.arange(len(own)) + before] = own
        last = [np.append(0, np.cumsum(own[i]))[np.cumsum(n)] for own, i, n in zip(self.digits, ids, counts.T, strict=False)]
        ends_name, joined = sum(last).tolist(), "".join(names.tolist())
        return [joined[a : b - 1] for a, b in zip([0, *ends_name], ends_name, strict=False)], counts, links

    def align_texts(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Align texts, none of them empty.

        For each text (number of first tokens, second tokens and groups) and the
        groups as text; then, text after text, the different linked pairs as
        places in ``pairs``, with where each text's begin and how often each is linked.
        A text that one of the tokenizers does not give back has none of these.
        """
        if len(self.places) > _CACHED_WORDS:
            self._forget()
        split = [_BETWEEN_WORDS.split(t) for t in texts]
        words = list(chain.from_iterable(split))
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if new:
            self._learn(new)
        places = list(map(self.places.__getitem__, words))
        at, n_words = np.array(places), np.array([len(w) for w in split])
        ends = np.cumsum(n_words)
        counts = np.add.reduceat(self.counts[at], ends - n_words)
        groups = [list(map(self.groups.__getitem__, places[a:b])) for a, b in zip((ends - n_words).tolist(), ends.tolist(), strict=True)]
        lost = np.array([None in own for own in groups])
        counts[lost] = 0
        sizes = np.where(np.repeat(lost, n_words), 0, self.counts[at, 2])
        link_ends = np.cumsum(sizes)
        links = self.links[np.repeat(self.starts[at] - link_ends + sizes, sizes) + np.arange(link_ends[-1])]
        found, times = np.unique(np.repeat(np.arange(len(texts)), counts[:, 2]) * len(self.pairs) + links, return_counts=True)
        begins = np.searchsorted(found, np.arange(len(texts) + 1) * len(self.pairs))
        if any(len(w) > _LONG_WORD for w in new):  # long words hardly come again and take much room
            self._forget()
        return counts, ["" if none else ";".join(own) for none, own in zip(lost, groups, strict=True)], found % len(self.pairs), begins, times


def tokenizer_files(folder: str | None = None) -> tuple[str, bytes]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of ``folder``, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return first.read(), second.read()


def _parts(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, ``most`` of their sizes at a time and at most one row more."""
    ends = (np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most, append=-1)) + 1).tolist()
    for a, b in zip([0, *ends], ends, strict=False):
        yield batch.slice(a, b - a)


def align_distinct(
    docs: DataFrame, files: tuple[str, bytes], pairs: np.ndarray, *, text_col: str = "text", groups: Column | None = None
) -> DataFrame:
    """One row for each distinct text that is neither null nor empty, stored.

    text_key (a digest of the text), copies, n_first, n_second and n_groups,
    groups (ids as ``a1,a2|b1;a3|b2,b3``, or an expression over them), links
    (an array with the place in ``pairs`` of each different linked pair) and
    times (how often the text has each of them).
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(*files, pairs)
        for batch in batches:
            for part in _parts(batch, pc.binary_length(batch.column("text")).to_numpy(), _TEXT_BYTES):
                counts, groups, links, begins, times = aligner.align_texts(part.column("text").to_pylist())
                lists = [pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(x, pa.int32())) for x in (links, times)]
                columns = [*(pa.array(c) for c in counts.T), pa.array(groups, pa.string()), *lists]
                yield pa.RecordBatch.from_arrays([part.column("text_key"), part.column("copies"), *columns], names)

    names = ["text_key", "copies", "n_first", "n_second", "n_groups", "groups", "links", "times"]
    texts = docs.select(F.col(text_col).alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    keyed = texts.select(text_key("text"), "copies", "text")
    found = keyed.mapInArrow(
        rows, "text_key binary, copies long, n_first long, n_second long, n_groups long, groups string, links array<int>, times array<int>"
    )
    return stored(found if groups is None else found.withColumn("groups", groups), "aligned")


def text_key(text_col: str) -> Column:
    """A digest that tells distinct texts apart."""
    return F.unhex(F.sha2(F.col(text_col), 256)).alias("text_key")


def _linked(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Some texts at a time, with how many different pairs each has, all these pairs and how often each is linked."""
    for part in _parts(batch, pc.list_value_length(batch.column("links")).to_numpy(), _PAIRS):
        links, times = part.column("links"), part.column("times")
        yield part, np.diff(links.offsets.to_numpy()), links.flatten().to_numpy(), times.flatten().to_numpy()


def link_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` possible pairs is linked in the whole corpus."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part, sizes, links, times in _linked(batch):
                np.add.at(total, links, times * np.repeat(part.column("copies").to_numpy(), sizes))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["pair", "n"])

    counted = aligned.select("links", "times", "copies").mapInArrow(sums, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return counts


def align_documents(
    docs: DataFrame, files: tuple[str, bytes], *, id_col: str = "doc_id", text_col: str = "text", groups: Column | None = None
) -> DataFrame:
    """Alignment measures of every row of ``docs``; other columns are ignored.

    (doc_id, n_first, n_second, n_groups, n_links, n_best, count_sum, groups):
    n_best links are among the most frequent of their second id in the corpus,
    ties included; count_sum adds up how often each link's ids are linked in
    the corpus, repeated texts counted each time. Texts that are null, empty or
    not given back by both tokenizers have zeros and empty groups. The groups
    take several times the room of their text; an expression over the column
    ``groups`` that yields a shorter text can stand in for them.
    """
    pairs = TokenAligner(*files).pairs
    aligned = align_distinct(docs, files, pairs, text_col=text_col, groups=groups)
    counts = link_counts(aligned, len(pairs))
    second = pairs & (2**_ID_BITS - 1)
    highest = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    best = counts == highest[second]

    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sizes, links, times in _linked(batch):
                ends = np.append(0, np.cumsum(sizes))
                share = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values[links] * times, dtype=np.int64))[ends]))
                yield pa.RecordBatch.from_arrays([*part.drop_columns(["links", "times"]).columns, share(best), share(counts)], names)

    names = ["text_key", "n_first", "n_second", "n_groups", "groups", "n_best", "count_sum"]
    scored = aligned.select(*names[:5], "links", "times").mapInArrow(
        measures, "text_key binary, n_first long, n_second long, n_groups long, groups string, n_best long, count_sum long"
    )
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.when(F.col(text_col) != "", text_key(text_col)).alias("text_key"))
    count = lambda name, source: F.coalesce(F.col(source), F.lit(0)).cast("long").alias(name)
    return keyed.join(scored, "text_key", "left").select(
        "doc_id", count("n_first", "n_first"), count("n_second", "n_second"), count("n_groups", "n_groups"), count("n_links", "n_groups"),
        count("n_best", "n_best"), count("count_sum", "count_sum"), F.coalesce("groups", F.lit("")).alias("groups"),
    )
