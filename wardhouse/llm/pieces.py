"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them.

The pieces and their log scores lie in a double-array trie, and a text is cut
into the pieces with the largest sum of scores (the Viterbi path of a unigram
model). Characters that no piece covers become byte pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

MARK = "▁"
# A word for a mark that a text itself holds; no other word starts like this.
_OWN_MARK = f"\0{MARK}"
_CACHED_WORDS = 300_000
_LONG_WORD = 48
_TEXTS = 256
_UNKNOWN_PENALTY = 10.0


class DoubleArrayTrie:
    """A trie over character codes in two flat arrays.

    The child of state s by code c is base[s] + c, if check of that place is s.
    """

    def __init__(self, keys: Sequence[str]):
        self.codes = {c: i for i, c in enumerate(sorted({c for k in keys for c in k}), 1)}
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for value, key in enumerate(keys):
            node = 0
            for c in key:
                node = children[node].setdefault(self.codes[c], len(children))
                if node == len(children):
                    children.append({})
            ends[node] = value
        room = len(children) + 2 * len(self.codes) + 2
        self.base, self.check, self.value = [0] * room, [-1] * room, [-1] * room
        self.check[0] = 0
        place, free = {0: 0}, 1
        for node, below in enumerate(children):
            state = place[node]
            self.value[state] = ends.get(node, -1)
            if not below:
                continue
            codes = sorted(below)
            while self.check[free] >= 0:
                free += 1
            at, tries = max(free - codes[0], 0), 0
            while any(at + c < len(self.check) and self.check[at + c] >= 0 for c in codes):
                at, tries = at + 1, tries + 1
            if tries > 64:  # the places before are nearly full
                free = at + codes[0]
            if (more := at + codes[-1] + 1 - len(self.check)) > 0:
                self.base += [0] * more
                self.check += [-1] * more
                self.value += [-1] * more
            self.base[state] = at
            for c in codes:
                self.check[at + c] = state
                place[below[c]] = at + c
            if free + 1 >= len(self.check):
                self.base.append(0)
                self.check.append(-1)
                self.value.append(-1)


class PieceModel:
    """A vocabulary with scores that encodes and decodes single texts.

    Spaces become the mark U+2581 and one is put before the text. A mark that
    the text itself holds is written in byte pieces, so decoding gives back
    every text unchanged.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], byte_ids: Sequence[int], usable: Sequence[int]):
        self.pieces = list(pieces)
        self.ids = list(usable)
        self.scores = [float(scores[i]) for i in self.ids]
        self.trie = DoubleArrayTrie([pieces[i] for i in self.ids])
        self.byte_ids = list(byte_ids)
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        self.text_of = [b"" if i in self.byte_of else p.replace(MARK, " ").encode() for i, p in enumerate(self.pieces)]
        for i, b in self.byte_of.items():
            self.text_of[i] = bytes([b])
        self.fallback = min(self.scores, default=0.0) - _UNKNOWN_PENALTY
        texts = [pieces[i] for i in self.ids]
        # Where no piece reaches across, a text can be cut without changing the best path.
        ends_words = not any(MARK in p.lstrip(MARK) for p in texts)
        ends_lines = not any("\n" in p and len(p) > 1 for p in texts)
        line = "\n" if ends_lines else ""
        self.words = re.compile(f"{MARK}*[^{MARK}\0{line}]+|{MARK}+|\0{'|' * bool(line)}{line}" if ends_words else r"\0|[^\0]+")
        self.single = {p for p in texts if len(p) == 1}
        self.arrays = [np.array(a) for a in (self.trie.base, self.trie.check, self.trie.value, self.scores, self.ids)]

    @classmethod
    def load(cls, content: bytes) -> PieceModel:
        """From the content of a model file; special pieces are never produced."""
        p = SentencePieceProcessor(model_proto=content)
        n = range(p.get_piece_size())
        by_byte = {p.id_to_piece(i): i for i in n if p.is_byte(i)}
        if len(by_byte) != 256:
            raise ValueError("the vocabulary has no byte pieces")
        special = lambda i: p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i)
        return cls([p.id_to_piece(i) for i in n], [p.get_score(i) for i in n], [by_byte[f"<0x{b:02X}>"] for b in range(256)], [i for i in n if not special(i)])

    def best_path(self, word: str) -> tuple[int, ...]:
        """Ids on the path with the largest sum of scores; the first found wins a tie."""
        if word == _OWN_MARK:
            return tuple(self.byte_ids[b] for b in MARK.encode())
        n = len(word)
        codes, base, check, value, scores = self.trie.codes, self.trie.base, self.trie.check, self.trie.value, self.scores
        chars = [codes.get(c, 0) for c in word]
        best, back = [0.0] + [-np.inf] * n, [(0, -1)] * (n + 1)
        for i in range(n):
            so_far, state = best[i], 0
            for j in range(i, n):
                if not (c := chars[j]):
                    break
                to = base[state] + c
                if to >= len(check) or check[to] != state:
                    break
                state = to
                if (v := value[state]) >= 0 and (total := so_far + scores[v]) > best[j + 1]:
                    best[j + 1], back[j + 1] = total, (i, v)
            if so_far + self.fallback > best[i + 1]:
                best[i + 1], back[i + 1] = so_far + self.fallback, (i, -1)
        out: list[int] = []
        while n:
            start, v = back[n]
            out.extend([self.ids[v]] if v >= 0 else [self.byte_ids[b] for b in reversed(word[start].encode())])
            n = start
        return tuple(reversed(out))

    def best_paths(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``best_path`` for many words of one length at once: all ids, and how many each word has.

        Every character must be a piece of its own.
        """
        count, n = len(words), len(words[0])
        base, check, value, scores, ids = self.arrays
        letters, at = np.unique(np.array(words).view("U1"), return_inverse=True)
        chars = np.array([self.trie.codes[c] for c in letters.tolist()])[at].reshape(count, n)
        best, start, piece = np.full((n + 1, count), -np.inf), np.zeros((n + 1, count), np.int32), np.zeros((n + 1, count), np.int32)
        best[0] = 0
        for i in range(n):
            row, state = np.arange(count), np.zeros(count, np.int64)
            for j in range(i, n):
                to = base[state] + chars[row, j]
                to[to >= len(check)] = len(check) - 1
                known = check[to] == state
                row, state = row[known], to[known]
                if not len(row):
                    break
                v = value[state]
                total = np.where(v >= 0, best[i, row] + scores[v], -np.inf)
                better = total > best[j + 1, row]
                to = row[better]
                best[j + 1, to], start[j + 1, to], piece[j + 1, to] = total[better], i, v[better]
        place, steps, every = np.full(count, n), [], np.arange(count)
        while place.any():
            steps.append(np.where(place > 0, ids[piece[place, every]], -1))
            place = start[place, every]
        path = np.array(steps[::-1]).T
        return path[path >= 0].astype(np.int32), (path >= 0).sum(1)

    def split(self, text: str) -> list[str]:
        """Words whose pieces, one after the other, are those of the text."""
        if not text:
            return []
        first, *rest = text.split(MARK)
        words = self.words.findall(MARK + first.replace(" ", MARK))
        for part in rest:
            words.append(_OWN_MARK)
            words += self.words.findall(part.replace(" ", MARK))
        return words

    def decode(self, ids: Sequence[int]) -> str:
        """The text of a list of ids, without the space put before it."""
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


class Encoder:
    """Encodes many texts and remembers the pieces of the words it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def _learn(self, words: set[str]) -> None:
        plain: dict[int, list[str]] = {}
        ids, sizes = [self.ids], [self.sizes]
        for word in words:
            if len(word) <= _LONG_WORD and self.model.single.issuperset(word):
                plain.setdefault(len(word), []).append(word)
            else:
                self.known[word] = len(self.known)
                path = self.model.best_path(word)
                ids.append(np.array(path, np.int32))
                sizes.append(np.array([len(path)]))
        for same in plain.values():
            self.known.update(zip(same, range(len(self.known), len(self.known) + len(same)), strict=True))
            found, lengths = self.model.best_paths(same)
            ids.append(found)
            sizes.append(lengths)
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if len(self.known) > _CACHED_WORDS:
            self._forget()
        split = [self.model.split(t) for t in texts]
        words = [w for s in split for w in s]
        if new := set(words).difference(self.known):
            self._learn(new)
        if not words:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.diff(np.append(0, ends)[np.cumsum([0, *map(len, split)])])


def load_pieces(path: str | None = None) -> PieceModel:
    """The model at ``path``, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return PieceModel.load(f.read())


def encode(
    docs: DataFrame, model: PieceModel, *, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str | None = None
) -> DataFrame:
    """``docs`` with ``ids_col``: the pieces of each whole text.

    With ``decoded_col`` the text that the pieces decode to is added in the same
    pass. A null text has null, an empty text no pieces. All rows and columns are
    kept; columns that already have the new names are replaced.
    """
    docs = docs.drop(ids_col, *[decoded_col] * bool(decoded_col))
    at = docs.columns.index(text_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                texts = part.column(at)
                values, sizes = encoder.encode([t or "" for t in texts.to_pylist()])
                offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                ids = pa.ListArray.from_arrays(offsets, pa.array(values), mask=pa.array(texts.is_null().to_pylist()))
                new = {ids_col: ids}
                if decoded_col:
                    new[decoded_col] = _decoded(model, ids)
                yield pa.RecordBatch.from_arrays([*part.columns, *new.values()], [*part.schema.names, *new])

    schema = StructType([*docs.schema, StructField(ids_col, ArrayType(IntegerType()))])
    return docs.mapInArrow(rows, schema.add(decoded_col, StringType()) if decoded_col else schema)


def _decoded(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    return pa.array([model.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in ids], pa.string())


def decode(docs: DataFrame, model: PieceModel, *, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with ``text_col``: the text of each list of pieces; null for null."""
    docs = docs.drop(text_col)
    at = docs.columns.index(ids_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(model, batch.column(at))], [*batch.schema.names, text_col])

    return docs.mapInArrow(rows, StructType([*docs.schema, StructField(text_col, StringType())]))
