"""Dense surrogate keys: equal to a global sort, whatever the partitioning."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from wardhouse.operators.keys import surrogate_key


def _reference(rows, key):
    return sorted(rows, key=key)


def test_keys_equal_global_order_under_any_partitioning(spark):
    base = datetime(2150, 1, 1)
    rows = [(base + timedelta(minutes=(i * 7919) % 5000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, id bigint")
    expected = [(k + 1, t, i) for k, (t, i) in enumerate(_reference(rows, key=lambda r: (r[0], r[1])))]
    for parts in (1, 3, 11):
        got = surrogate_key(df.repartition(parts), ["t", "id"], "k", buckets=32).orderBy("k").collect()
        assert [tuple(r) for r in got] == expected
    single = surrogate_key(df, ["t", "id"], "k", buckets=1).orderBy("k").collect()
    assert [tuple(r) for r in single] == expected


def test_copies_get_their_own_keys(spark):
    rows = [(1, "a")] * 5 + [(2, "b")] * 3 + [(0, "z")]
    df = spark.createDataFrame(rows, "n bigint, s string")
    got = surrogate_key(df.repartition(4), ["n"], "k", copies=True).orderBy("k").collect()
    assert [r.k for r in got] == list(range(1, 10))
    assert [(r.n, r.s) for r in got] == [(0, "z")] + [(1, "a")] * 5 + [(2, "b")] * 3


def test_nulls_first_and_code_point_order(spark):
    # Made-up unit names with a trailing space, upper/lower case and non-ASCII letters.
    names = [None, "Medicine", "Medicine ", "medicine", "Ärzte", "Neuro – East", "ZZZ", "Zürich"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = surrogate_key(df, ["s"], "k", buckets=4).orderBy("k").collect()
    expected = [None] + sorted([n for n in names if n is not None])
    assert [r.s for r in got] == expected


def test_start_offset(spark):
    df = spark.range(10).select(F.col("id").alias("v"))
    got = surrogate_key(df, ["v"], "k", start=101).orderBy("k").collect()
    assert [r.k for r in got] == list(range(101, 111))
    assert [r.v for r in got] == list(range(10))


def test_ranges_are_cut_again_within_themselves(spark):
    # Most keys share one value, and all names begin alike.
    names = [f"a common beginning {i % 997:05}" for i in range(2500)] + [None, "a common", "a common beginning 00500é"] + ["a common beginning 00003"] * 500
    df = spark.createDataFrame(list(enumerate(names)), "id bigint, s string")
    got = surrogate_key(df, ["s", "id"], "k", rows_per_range=4).orderBy("k").collect()
    want = sorted(enumerate(names), key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    assert [(r.k, r.id) for r in got] == [(k + 1, i) for k, (i, _) in enumerate(want)]
