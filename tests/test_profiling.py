"""Profiling figures on small rows built by the tests, with constant, empty and NaN inputs."""

import datetime as dt
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from pricelens.operators import approx as A
from pricelens.operators import profiling as P
from pricelens.operators import returns as RT
from pricelens.operators.quality import threshold_gate
from pricelens.plans.tables import panel

NAN = float("nan")


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(0.3,)] * 5 + [(NAN,), (None,)], "v double").repartition(3)
    rows = P.histogram(const, "v", 10).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["count"] for r in rows) == 5
    assert [r["bin"] for r in rows if r["count"]] == [6]
    assert rows[0]["lower"] == pytest.approx(-0.2) and rows[-1]["upper"] == pytest.approx(0.8)
    empty = spark.createDataFrame([(None,)], "v double")
    assert P.histogram(empty, "v", 10).count() == 0


def test_histogram_last_bin_holds_the_maximum(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)], "v double")
    rows = {r["bin"]: r["count"] for r in P.histogram(df, "v", 5).collect()}
    assert rows == {1: 2, 2: 2, 3: 2, 4: 2, 5: 3}


def test_correlation_null_for_constant_and_short(spark):
    df = spark.createDataFrame([(0.1, 1.0, 5.0), (0.1, 2.0, None), (0.1, 3.0, 7.0)], "a double, b double, c double").repartition(3)
    got = {(r["a"], r["b"]): (r["n"], r["corr"]) for r in P.correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == (3, None) and got[("a", "a")] == (3, None)
    assert got[("b", "b")] == (3, 1.0)
    assert got[("b", "c")][0] == 2 and got[("b", "c")][1] == pytest.approx(1.0)
    assert got[("c", "b")] == got[("b", "c")]


def test_describe_skips_nan_and_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (NAN,), (None,)], "x double")
    r = P.describe(df).first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (4, 2.5, 1.0, 4.0)
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 3.25)
    assert r["std"] == pytest.approx(statistics.stdev([1, 2, 3, 4]))
    one = P.describe(spark.createDataFrame([(1.0,)], "x double")).first()
    assert one["std"] is None


def test_box_stats_whiskers_and_outliers(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, -50.0]
    r = P.box_stats(spark.createDataFrame([(v,) for v in values], "v double"), "v").first()
    s = sorted(values)
    q1, q3 = 1.5, 4.5
    assert (r["q1"], r["median"], r["q3"]) == (q1, 3.0, q3)
    assert r["lower_whisker"] == 1.0 and r["upper_whisker"] == 5.0
    assert (r["outliers_low"], r["outliers_high"]) == (1, 1)
    assert s[0] == -50.0


def test_top_entities_ties_by_name(spark):
    counts = spark.createDataFrame([("B", 5), ("A", 5), ("C", 7), ("D", 1)], "ticker string, n long")
    assert [(r["rank"], r["ticker"]) for r in P.top_entities(counts, 3).collect()] == [(1, "C"), (2, "A"), (3, "B")]


def test_required_columns_absent_column(spark):
    df = spark.createDataFrame([("A", None), ("B", NAN)], "ticker string, close_price double")
    got = {r["column"]: (r["present"], r["missing"], r["status"]) for r in P.required_columns(df).collect()}
    assert got == {"ticker": (True, 0, "PASS"), "trade_date": (False, None, "FAIL"),
                   "close_price": (True, 2, "FAIL"), "volume": (False, None, "FAIL")}


def rank_error_ok(values, q, got):
    n = len(values)
    smaller = sum(v < got for v in values)
    at_most = sum(v <= got for v in values)
    return got in values and smaller <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_estimated_quartiles_within_rank_error(spark, data_root):
    p = panel(spark, os.path.join(data_root, "sf0.01"))
    closes = [r[0] for r in p.select("close_price").collect() if r[0] is not None and not math.isnan(r[0])]
    box = A.approx_box_stats(p, "close_price").first()
    for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        assert rank_error_ok(closes, q, box[name])
    described = {r["column"]: r for r in A.approx_describe(p).collect()}
    assert described["close_price"]["count"] == len(closes)


def test_estimated_distinct_and_heavy_tickers(spark, data_root):
    p = panel(spark, os.path.join(data_root, "sf0.01"))
    exact = {r["year"]: r["n"] for r in p.where("year is not null").groupBy("year").agg(F.count_distinct("ticker").alias("n")).collect()}
    est = {r["year"]: r["distinct_tickers"] for r in A.approx_distinct_tickers(p).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
    counts = {r["ticker"]: r["n"] for r in P.entity_counts(p).collect()}
    n_rows = sum(counts.values())
    top = A.approx_top_entities(p, 10).collect()
    kth = sorted(counts.values(), reverse=True)[9]
    assert len(top) == 10
    for r in top:
        assert abs(r["n_est"] - counts[r["ticker"]]) <= 0.001 * n_rows
        assert counts[r["ticker"]] >= kth - 0.001 * n_rows
    must = {t for t, n in counts.items() if n > kth + 0.001 * n_rows}
    assert must <= {r["ticker"] for r in top}


def small_panel(spark):
    """Four rows made up for the test: one repeated key, and a missing date, close and year."""
    rows = [("ASH", "2020-01-02", 1.0, 2020), ("ASH", "2020-01-02", 1.5, 2020), ("ASH", None, 2.0, 2019), ("BAY", "2020-01-03", None, None)]
    return spark.createDataFrame(rows, "ticker string, trade_date string, close_price double, year int")


def test_limits_are_met_by_equal_figures(spark):
    limits = spark.createDataFrame(
        [("missingDataPercentage", 25.0), ("duplicatePercentage", 20.0), ("minObservationsPerTicker", 2.0)],
        "limit_name string, limit_value double",
    )
    assert {tuple(r) for r in threshold_gate(small_panel(spark), limits).collect()} == {
        ("missing", "ticker", 0.0, 25.0, True),
        ("missing", "trade_date", 25.0, 25.0, True),
        ("missing", "close_price", 25.0, 25.0, True),
        ("missing", "year", 25.0, 25.0, True),
        ("duplicates", "ticker + trade_date", 25.0, 20.0, False),
        ("history", "ASH", 2.0, 2.0, True),
        ("history", "BAY", 1.0, 2.0, False),
    }


def test_coverage_cells_and_repeats_of_a_small_panel(spark):
    panel = small_panel(spark)
    first, last = dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    assert tuple(P.temporal_coverage(panel).first()) == (first, last, 1, 2, 2019, 2020, 2)
    assert tuple(P.cell_completeness(panel).first()) == (16, 3, 81.25, 3)
    assert tuple(P.duplicate_summary(panel).first()) == (4, 1, 25.0)
    assert [tuple(r) for r in P.duplicate_rows(panel).orderBy("close_price").collect()] == [
        ("ASH", "2020-01-02", 1.0, 2020, 2), ("ASH", "2020-01-02", 1.5, 2020, 2)]


def test_signs_of_prices_by_hand(spark):
    rows = [(-1.0, 0.0, None), (0.0, 5.0, 2.0), (NAN, 7.0, -3.0), (4.0, None, 0.0)]
    df = spark.createDataFrame(rows, "close_price double, volume double, open_price double")
    got = {r["column"]: tuple(r)[1:] for r in P.sign_profile(df).collect()}
    assert got == {"close_price": (1, 1, 1, -1.0, 4.0), "volume": (0, 1, 1, 0.0, 7.0), "open_price": (1, 1, 1, None, None)}


def test_rows_per_ticker_and_history_by_hand(spark):
    rows = [("A", "2020-01-01"), ("A", "2020-01-01"), ("A", None), ("a", "bad"), (None, "2020-01-01")]
    df = spark.createDataFrame(rows, "ticker string, trade_date string")
    assert {tuple(r) for r in P.entity_counts(df).collect()} == {("A", 3), ("a", 1)}
    assert [tuple(r) for r in P.sufficient_history(df, min_obs=2).collect()] == [("A", 2)]


def test_return_matrix_and_correlation_by_hand(spark):
    days = [dt.date(2020, 1, i) for i in (1, 2, 3)]
    rows = [("A", d, r) for d, r in zip(days, (0.1, 0.2, 0.3))] + [("B", d, r) for d, r in zip(days, (-0.2, -0.4, -0.6))] + [("C", days[0], 9.0)]
    returns = spark.createDataFrame(rows, "ticker string, trade_date date, log_return double")
    ranked = spark.createDataFrame([(1, "B"), (2, "A")], "rank int, ticker string")
    matrix = P.return_matrix(returns, ranked, k=3).orderBy("trade_date").collect()
    assert [tuple(r) for r in matrix] == [(days[0], -0.2, 0.1, None), (days[1], -0.4, 0.2, None), (days[2], -0.6, 0.3, None)]
    pairs = {(r["a"], r["b"]): (r["n"], r["corr"]) for r in P.return_correlation(returns, ranked, k=3).collect()}
    assert pairs[("A", "B")] == (3, pytest.approx(-1.0))
    assert all("C" not in pair for pair in pairs)


def test_daily_returns_are_not_filled_over_missing_closes(spark):
    rows = [("A", dt.date(2020, 1, i + 1), c) for i, c in enumerate((10.0, 15.0, None, 30.0, 15.0))]
    got = RT.entity_returns(spark.createDataFrame(rows, "ticker string, trade_date date, close_price double")).orderBy("trade_date").collect()
    assert [r["simple_return"] for r in got] == [None, 0.5, None, None, -0.5]
    assert got[4]["log_return"] == pytest.approx(-math.log(2))
