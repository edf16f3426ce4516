"""Personal data by known forms and by contexts learned from them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. They are the seeds of a bootstrap: the labels written before them
("phone:", "card no =") and the words around them ("call me on", "is my number")
become patterns, patterns and the values beside them score each other in Spark
until the scores settle, and patterns that keep company with personal data then
find values whose form alone says nothing.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.sources.layers import stored

KINDS = ("email", "ip", "card", "phone")
MAX_PATTERNS = 100_000
# What a value found by a pattern is worth to other patterns, against 1 for a value of known form.
TRUST = 0.8
SETTLED = 0.01
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_VALUE = re.compile(r"(?<![\w@.+-])[A-Z]{0,3}[0-9][0-9A-Za-z.+-]{4,}")
# The one or two words before a value, if a colon, equals or number sign ends them.
_LABEL = re.compile(r"((?:[^\W\d_]{2,20}[ .]{0,2}){1,2})[ ]?[:=#][ \"']{0,2}$")
# The two words right before a value, and right after it.
_BEFORE = re.compile(r"(?<![^\W_])([^\W\d_]{1,20})\s([^\W\d_]{1,20})\s[\"'(]?$")
_AFTER = re.compile(r"[\"')]?\s([^\W\d_]{1,20})\s([^\W\d_]{1,20})(?![^\W_])")


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data that its form gives away, by start and kind.

    Each kind is matched from left to right without overlaps; a match that fails
    its check (parts of an IP address over 255, a card number of other than 14 to
    19 digits or a wrong check digit, a phone number of other than 10 to 15
    digits) is dropped. Positions count code points; the end is exclusive.
    """
    found = [(*span, 0) for span in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p := g.lstrip("0")) < 3 or len(p) == 3 and p <= "255" for g in m.groups())]
        found += [(*m.span(), 2) for m in _CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda x: (x[0], x[2]))]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c not in " -"] if len(match) < 40 else []
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def other_values(text: str, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, list[str]]]:
    """(start, end, contexts) of values with a digit that have a context and touch no known span."""
    if not _DIGIT.search(text):
        return
    for m in _VALUE.finditer(text):
        if (found := contexts(text, *m.span())) and not any(m.start() < y and x < m.end() for x, y, _ in known):
            yield *m.span(), found


def contexts(text: str, start: int, end: int) -> list[str]:
    """What stands around a value: its label, as in "phone", or else the words before it ("me on _"), and those after it ("_ is my")."""
    before, found = text[max(0, start - 48) : start], []
    if m := _LABEL.search(before):
        found.append(" ".join(m[1].lower().replace(".", " ").split()))
    elif m := _BEFORE.search(before):
        found.append(f"{m[1]} {m[2]} _".lower())
    if m := _AFTER.match(text, end):
        found.append(f"_ {m[1]} {m[2]}".lower())
    return found


def learn_patterns(docs: DataFrame, *, text_col: str = "text", min_seeds: int = 5, confidence: float = 0.8, max_patterns: int = MAX_PATTERNS) -> dict[str, str]:
    """Contexts that keep company with personal data, each with its most frequent kind.

    The graph links contexts to the values in them. A value found by its form
    has score 1. In each round a context scores the mean of its values, where
    any other value scores ``TRUST`` times the best of its other contexts on the
    same side: a context never confirms itself, nor do the words before and
    after one value confirm each other. A context is kept if it scores
    ``confidence`` and holds ``min_seeds`` different seeds: values of known form,
    or found by another context of that confidence. Scores only rise, and rounds
    end when they settle. The model holds the ``max_patterns`` contexts with most
    seeds; a warning says if there are more. Null and empty texts have no values.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = known_spans(text)
                around = [(a, b, kind, contexts(text, a, b)) for a, b, kind in known] + [(a, b, None, c) for a, b, c in other_values(text, known)]
                # Each side of a value is a node of its own.
                out += [(label, f"{label[0] == '_':d}{text[a:b]}", kind) for a, b, kind, found in around for label in found]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*out) if out else ([], [], []))], ["label", "value", "kind"])

    graph = stored(docs.select(F.col(text_col).alias("text")).mapInArrow(rows, "label string, value string, kind string").distinct(), "contexts")
    known = graph.groupBy("value").agg(F.max("kind").alias("form"))
    graph = stored(graph.join(known, "value").select("label", "value", "form").distinct(), "known-values")
    scored = graph.select("label", F.col("form").isNotNull().cast("double").alias("score"), F.col("form").alias("kind"))
    last = (0, 0.0)
    while True:
        labels = stored(
            scored.groupBy("label").agg(F.avg("score").alias("confidence"), F.count("kind").alias("seeds"), F.mode("kind", True).alias("most")).where(F.col("seeds") >= min_seeds),
            "scored-contexts",
        )
        n, total = labels.agg(F.count("*"), F.coalesce(F.sum("confidence"), F.lit(0.0))).first()
        if n == last[0] and total - last[1] <= SETTLED:
            break
        last = (n, total)
        held = graph.where("form is null").join(labels, "label").select("value", F.struct("confidence", "label", "most").alias("by"))
        best = held.groupBy("value").agg(F.max("by").alias("best"))
        second = held.join(best, "value").where("by.label != best.label").groupBy("value").agg(F.max("by").alias("second"))
        other = F.when(F.col("label") == F.col("best.label"), F.col("second")).otherwise(F.col("best"))
        scored = graph.join(best.join(second, "value", "left"), "value", "left").withColumn("other", other).select(
            "label",
            F.when(F.col("form").isNotNull(), 1.0).otherwise(F.coalesce(F.col("other.confidence") * TRUST, F.lit(0.0))).alias("score"),
            F.coalesce("form", F.when(F.col("other.confidence") >= confidence, F.col("other.most"))).alias("kind"),
        )
    kept = labels.where(F.col("confidence") >= confidence).orderBy(F.desc("seeds"), "label").limit(max_patterns + 1).collect()
    if len(kept) > max_patterns:
        logging.getLogger(__name__).warning("more than %d contexts of personal data; those with fewest seeds are left out", max_patterns)
    return {r["label"]: r["most"] for r in kept[:max_patterns]}


def all_spans(text: str, patterns: dict[str, str]) -> tuple[list, list]:
    """The known spans, and these with what the patterns add, both by start and kind."""
    known = known_spans(text)
    more = [
        (a, b, patterns[label])
        for a, b, found in (other_values(text, known) if patterns else ())
        if (label := next((c for c in found if c in patterns), None))
    ]
    return known, sorted(known + more, key=lambda x: (x[0], KINDS.index(x[2]))) if more else known


def personal_data(docs: DataFrame, patterns: dict[str, str], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, known, spans) of every whole text: spans found by form, and all spans.

    Null and empty texts have no spans. Repeated rows are kept and other columns
    are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [all_spans(t.as_py() or "", patterns) for t in batch.column("text")]
            columns = [pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in f[i]] for f in found], kind) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], [id_col, "known", "spans"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        rows, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, known {SPANS}, spans {SPANS}"
    )


def redact(docs: DataFrame, patterns: dict[str, str], *, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one, named for the first. All rows and columns are kept.
    """
    at = docs.columns.index(text_col)

    def clean(text: str | None) -> str | None:
        spans = all_spans(text, patterns)[1] if text else []
        if not spans:
            return text
        parts, end = [], 0
        for start, stop, kind in spans:
            if start >= end:
                parts += [text[end:start], f"[{kind.upper()}]"]
            end = max(end, stop)
        return "".join([*parts, text[end:]])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(at, batch.schema.field(at), pa.array([clean(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type))

    return docs.mapInArrow(rows, docs.schema)
