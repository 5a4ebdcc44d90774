"""Column helpers: packed label pairs, ISO dates, presence and nearest-rank quantiles."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pricelens.functions.columns import is_present, iso_date
from pricelens.functions.stats import nearest_rank, with_sliding_tail
from pricelens.operators.returns import pack_pair, unpack_pair


def test_packed_pairs_order_like_pairs_and_round_trip(spark):
    pairs = [(2020, 1), (2020, 4), (1999, 5), (2021, 0), (-3, -7), (2147483647, -2147483648), (-2147483648, 2147483647)]
    df = spark.createDataFrame(pairs, "y int, q int").withColumn("k", pack_pair(F.col("y"), F.col("q")))
    rows = df.select("y", "q", "k", unpack_pair(F.col("k")).alias("u")).collect()
    assert all((r["u"]["y"], r["u"]["q"]) == (r["y"], r["q"]) for r in rows)
    assert [(r["y"], r["q"]) for r in sorted(rows, key=lambda r: r["k"])] == sorted(pairs)


def test_iso_dates_need_the_exact_shape_and_a_real_day(spark):
    texts = ["2020-01-02", "2019-02-30", "2021-13-45", "2020/01/02", "2020-01-02 00:00:00", "01/02/2020", "2020-1-2", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string").select(iso_date(F.col("d"))).collect()]
    assert got == [dt.date(2020, 1, 2)] + [None] * 7


def test_presence_of_text_and_numbers(spark):
    df = spark.createDataFrame([("NULL", 1.0), ("null ", None), ("", float("nan"))], "s string, x double")
    got = df.select(is_present(F.col("s")).alias("s"), is_present(F.col("x"), dtype=df.schema["x"].dataType).alias("x")).collect()
    assert [(r["s"], r["x"]) for r in got] == [(False, True), (True, False), (True, True)]


def test_nearest_rank_uses_exact_decimal_arithmetic(spark):
    # ceil(0.55 * 100) is 55 exactly; in binary floating point it would round up to 56.
    df = spark.range(1).select(F.sequence(F.lit(1), F.lit(100)).alias("a"))
    assert df.select(nearest_rank(F.col("a"), F.size("a"), 0.55)).first()[0] == 55
    assert df.select(nearest_rank(F.col("a"), F.size("a"), 0.99)).first()[0] == 99


def interpolated(values, q):
    s = sorted(values)
    h = q * (len(s) - 1)
    lo = int(h)
    hi = min(lo + 1, len(s) - 1)
    return s[lo] + (h - lo) * (s[hi] - s[lo])


def test_exact_quantiles_by_selection_match_brute_force(spark):
    import random

    from pricelens.functions.quantiles import exact_quantiles

    rnd = random.Random(5)
    groups = {
        "ties": [rnd.choice([0.0, 0.0, 0.0, 1.0, 2.5]) for _ in range(3000)],
        "spread": [rnd.gauss(10, 3) for _ in range(4000)],
        "one": [7.0],
        "two": [1.0, 2.0],
        "const": [0.3] * 500,
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("spread", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    # A small sketch accuracy makes the large groups use narrow brackets.
    got = {r["g"]: (r["n"], r["quantiles"]) for r in exact_quantiles(df, ["g"], "v", qs, accuracy=200).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        n, values = got[g]
        assert n == len(vs)
        for q, value in zip(qs, values):
            assert math.isclose(value, interpolated(vs, q), rel_tol=1e-12, abs_tol=1e-12), (g, q)


@pytest.mark.parametrize("window,keep", [(1, 1), (5, 2), (13, 3), (64, 3), (252, 3)])
def test_sliding_tail_matches_sorting_every_window(spark, window, keep):
    rnd = random.Random(window)
    values = {k: [rnd.choice([None, 1.0, rnd.gauss(0, 1), float("nan")]) for _ in range(300)] for k in "ab"}
    rows = spark.createDataFrame([(k, i, v) for k, vs in values.items() for i, v in enumerate(vs)], "k string, i int, v double")
    for r in with_sliding_tail(rows, F.col("v"), [F.col("k")], "i", window, keep, "top").collect():
        before = [v for v in values[r["k"]][max(0, r["i"] - window) : r["i"]] if v is not None]
        expected = sorted(before, key=lambda v: (math.isnan(v), v), reverse=True)[:keep]
        assert r["top_n"] == len(before)
        assert r["top"] == pytest.approx(expected, nan_ok=True)


@pytest.mark.parametrize("margin", [-20, -1, 0])
def test_quantiles_of_missed_brackets_are_searched_again(spark, monkeypatch, margin):
    """A margin this small puts brackets beside the ranks they should hold."""
    from pricelens.functions import quantiles

    monkeypatch.setattr(quantiles, "BRACKET_MARGIN", margin)
    rnd = random.Random(5)
    values = {g: [round(rnd.gauss(0, 3), 2) for _ in range(n)] for g, n in (("a", 900), ("b", 701), ("c", 3))}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double")
    found = {r["g"]: r["quantiles"] for r in quantiles.exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75), accuracy=100).collect()}
    for g, vs in values.items():
        vs, n = sorted(vs), len(vs) - 1
        assert found[g] == pytest.approx([vs[int(q * n)] + (q * n - int(q * n)) * (vs[min(n, int(q * n) + 1)] - vs[int(q * n)]) for q in (0.25, 0.5, 0.75)])
