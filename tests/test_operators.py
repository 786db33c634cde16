"""Custom operators against straightforward single-machine computations on made-up rows."""

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import Window

from pricelens.operators.cooldown import cooldown_fired
from pricelens.operators.latest import latest_per

T0 = datetime(2026, 3, 1)


def series_rows(n=400, seed=7):
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 2) + [f"k{rnd.randint(0, 9)}" for _ in range(n // 2 - 10)] + [None] * 10
    out = []
    for i, k in enumerate(keys):
        t = T0 + timedelta(minutes=rnd.randint(0, 60 * 24 * 70))
        out.append((k, t.strftime("%Y-%m-%dT%H:%M:%S"), f"r{i:04d}", float(rnd.randint(1, 50)), t))
    # exact 30-day gaps and same-time rows
    out += [("edge", "2026-03-01T00:00:00", "e1", 5.0, T0), ("edge", "2026-03-31T00:00:00", "e2", 9.0, T0 + timedelta(days=30)),
            ("edge", "2026-03-31T00:00:01", "e3", 7.0, T0 + timedelta(days=30, seconds=1)),
            ("edge", "2026-03-31T00:00:01", "e4", 6.0, T0 + timedelta(days=30, seconds=1))]
    return out


@pytest.fixture(params=[1, 4, 50])
def busy_keys(spark, request):
    """Look-backs with one, some or all of the keys dealt out by bucket."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_latest_per_prefers_greatest_order_and_ignores_null_order(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", "2026-01-02", 2), ("a", "2026-01-01", 3), ("b", None, 4)],
                               "k string, ts string, v int")
    got = {r["k"]: r["v"] for r in latest_per(df, ["k"], ["ts"]).collect()}
    assert got == {"a": 2, "b": 4}


def sequential_cooldown(matches, initial, gap=timedelta(hours=6)):
    out = {}
    for key in {m[0] for m in matches}:
        last = initial.get(key)
        for _, t, mid in sorted(m for m in matches if m[0] == key):
            fire = last is None or t - last > gap
            if fire:
                last = t
            out[(key, mid)] = fire
    return out


def test_cooldown_matches_sequential_walk(spark):
    rnd = random.Random(11)
    matches = []
    for i in range(2400):
        key = 1 if i < 900 else rnd.randint(2, 30)   # one hot key
        t = T0 + timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        matches.append((key, t, i))
    # exactly six hours apart: the second is suppressed
    matches += [(99, T0, 5000), (99, T0 + timedelta(hours=6), 5001), (99, T0 + timedelta(hours=6, seconds=1), 5002)]
    # same time twice: only the smaller id can fire
    matches += [(98, T0, 6001), (98, T0, 6000)]
    # key 2 fired last in the midst of its matches, key 3 before and key 4 after all of them
    initial = {1: T0 - timedelta(hours=1), 2: T0 + timedelta(days=3), 3: T0 - timedelta(days=9), 4: T0 + timedelta(days=30), 99: None}
    df = spark.createDataFrame(matches, "k long, t timestamp, m long")
    init = spark.createDataFrame([(k, v) for k, v in initial.items() if v is not None], "k long, last_fired timestamp")
    got = {(r["k"], r["m"]): r["fired"] for r in cooldown_fired(df, init, "k", "t", "m").collect()}
    exp = sequential_cooldown(matches, initial)
    assert got == exp
    assert got[(99, 5001)] is False and got[(99, 5002)] is True and got[(98, 6000)] is True and got[(98, 6001)] is False
