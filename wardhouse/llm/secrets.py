"""Secrets in texts: candidates by form, false positives removed by a random forest.

The forest learns from findings that a person has judged or, where there are
none, from those that tell by themselves what they are (:func:`label_by_evidence`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.sources.layers import stored

MIN_LENGTH = 16
_SPACE = r"[\x20\x09-\x0D]++"
_FORM = r"[A-Za-z0-9+/_=.-]{16,}+"
# Names that people give to secrets, and to harmless values that look like them.
SECRET_NAMES = ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "auth", "bearer", "credential", "credentials")
HARMLESS_NAMES = ("sha", "sha1", "sha256", "md5", "hash", "commit", "checksum", "digest", "uuid", "id", "revision", "etag")
# How the keys of common services begin.
KEY_PREFIXES = r"^(AKIA|ASIA|AIza|ghp_|gho_|github_pat_|glpat-|xox[abps]-|sk_live_|sk-|npm_|eyJ)"
FEATURES = ("length", "transitions", "digits", "dictionary", "path", "assigned", "secret_name", "harmless_name", "before", "after")


def common_words(docs: DataFrame, *, text_col: str = "text", words: int = 300) -> list[str]:
    """The most frequent words of 4 to 12 letters in all texts."""
    found = docs.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))).alias("word"))
    return [r["word"] for r in found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect()]


def secret_candidates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of 16 or more key characters with a digit in the words of a whole text.

    Returns the id, position (of the word, from 0), run (its place among such
    runs of the word, with or without a digit, from 0), candidate, what stands
    before it in the word (from the run before on), and the two words before
    and the one after (null at the ends). Null and empty texts have none.
    """
    words = docs.select(F.col(id_col), F.split(text_col, _SPACE).alias("words"))
    word = lambda at: F.get("words", at)
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (F.length(word(i)) >= MIN_LENGTH) & word(i).rlike(_FORM))
    found = words.where("words is not null").select(id_col, "words", F.explode(places).alias("position")).select(
        id_col, "position",
        F.regexp_extract_all(word(F.col("position")), F.lit(_FORM), F.lit(0)).alias("runs"),
        F.split(word(F.col("position")), _FORM).alias("between"),
        F.when(F.col("position") > 1, word(F.col("position") - 2)).alias("before_last"),
        F.when(F.col("position") > 0, word(F.col("position") - 1)).alias("last"),
        word(F.col("position") + 1).alias("next"),
    )
    return found.select("*", F.posexplode("runs").alias("run", "candidate")).where(F.col("candidate").rlike("[0-9]")).select(
        id_col, "position", "run", "candidate",
        F.concat(F.when(F.col("run") > 0, F.get("runs", F.col("run") - 1)).otherwise(""), F.get("between", F.col("run"))).alias("lead"),
        "before_last", "last", "next",
    )


def with_features(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """``candidates`` with the numbers that the forest decides by."""
    # A name in the same word, as in key="..." or ?key=..., counts before the words ahead of it.
    inside = F.concat(F.regexp_extract("lead", r"[^,;&?{}]*$", 0), F.regexp_extract("candidate", r"^[A-Za-z_.-]+=(?=[^=])", 0))
    context = F.when(inside.rlike("[A-Za-z0-9]"), inside).otherwise(F.concat_ws(" ", "before_last", "last", inside))
    name = F.regexp_replace(F.lower(context), "[^a-z0-9 ]", " ")
    named = lambda names: name.rlike(rf"\b({'|'.join(names)})\b").cast("double")
    length = F.length("candidate").cast("double")
    covered = length - F.length(F.regexp_replace(F.lower("candidate"), "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "$", ""))
    changes = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
    plain = lambda c: F.coalesce(F.length(F.regexp_replace(c, "[^A-Za-z]", "")), F.lit(0)).cast("double")
    return candidates.withColumns({
        "length": length,
        "transitions": F.regexp_count("candidate", F.lit(changes)) / length,
        "digits": F.regexp_count("candidate", F.lit("[0-9]")) / length,
        "dictionary": covered / length,
        "path": F.col("candidate").rlike(r"/.*/|\.[a-z]{2,4}$").cast("double"),
        "assigned": context.rlike(r"[=:][^A-Za-z0-9=:]*$").cast("double"),
        "secret_name": named(SECRET_NAMES), "harmless_name": named(HARMLESS_NAMES),
        "before": plain(F.col("last")), "after": plain(F.col("next")),
    })


def label_by_evidence(candidates: DataFrame, *, most: int = 10_000) -> DataFrame:
    """Candidates that tell by themselves whether they are secrets, with ``is_secret`` 1 or 0.

    Secrets begin like the keys of a common service, follow the word Bearer, or
    are quoted, mixed of letters and digits, and without a pattern. Numbers,
    mail addresses, web addresses, identifiers in groups (UUIDs) and file names
    are none. None of this evidence is a feature of the forest, which so learns
    what both kinds look like elsewhere. All unclear candidates are left out.
    At most ``most`` of each kind are drawn, by hash.
    """
    value, after_quote = F.col("candidate"), F.col("lead").rlike("[\"'`]$")
    # Sixteen or more random characters hold at least eight different ones, nearly always.
    random = (F.size(F.array_distinct(F.split(value, ""))) >= 8) & value.rlike("^[A-Za-z0-9+/_=-]+$") & value.rlike("[A-Za-z]")
    grouped = value.rlike("^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$")
    harmless = value.rlike(r"^[0-9+/_=.-]+$") | grouped | value.rlike(r"\.[a-z]{2,5}$") | F.col("lead").rlike("@$|://$")
    secret = value.rlike(KEY_PREFIXES) | F.lower("last").eqNullSafe("bearer") | (after_quote & random & (F.col("harmless_name") == 0))
    told = stored(candidates.withColumn("is_secret", F.when(harmless, 0).when(secret, 1)).where("is_secret is not null"), "evidence")
    drawn = [told.where(F.col("is_secret") == kind).orderBy(F.xxhash64("candidate", "position"), "candidate", "position").limit(most) for kind in (0, 1)]
    return drawn[0].unionByName(drawn[1])


def fit_secret_forest(findings: DataFrame, *, label_col: str = "is_secret", trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """A forest trained on candidates with features and a label of 0 or 1.

    Other labels and nulls are left out; None if no finding has a label.
    """
    known = stored(findings.where(F.col(label_col).isin(0, 1)).select(*FEATURES, F.col(label_col).cast("double").alias("label")), "findings")
    if known.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1)
    return PipelineModel([assembler, forest.fit(assembler.transform(known))])


def judge_secrets(candidates: DataFrame, forest: PipelineModel | None, *, id_col: str = "doc_id") -> DataFrame:
    """One row per candidate with features: id, position, run, its first characters, a fingerprint, score and verdict.

    The secret itself is not repeated. Without a forest every candidate is
    reported with score 1.
    """
    if forest is None:
        scored = candidates.withColumn("score", F.lit(1.0))
    else:
        scored = forest.transform(candidates).withColumn("score", _second(vector_to_array("probability")))
    return scored.select(
        id_col, "position", "run", F.length("candidate").alias("length"), F.substring("candidate", 1, 4).alias("starts_with"),
        F.sha2("candidate", 256).alias("fingerprint"), "score", (F.col("score") >= 0.5).alias("is_secret"),
    )


def _second(values: Column) -> Column:
    return F.coalesce(F.get(values, F.lit(1)), F.lit(0.0))
