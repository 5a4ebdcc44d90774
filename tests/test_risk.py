"""Returns, VaR and SVaR on small series built by the tests, checked against brute force."""

import datetime as dt
import math
import random

import pytest

from pricelens.functions.multiset import expand_copies
from pricelens.operators import returns as RT
from pricelens.operators import risk as R

RISK = "ticker string, trade_date date, close_price double, quarter int, year int"
PANEL = "ticker string, trade_date string, open_price double, close_price double, quarter int, year int"


def day(i, start=dt.date(2008, 1, 1)):
    return start + dt.timedelta(days=i)


def q_of(d):
    return (d.month - 1) // 3 + 1


def wandering_prices(n, seed):
    """Closes of three tickers that change at random every day, made up for the tests."""
    rnd = random.Random(seed)
    rows = []
    for ticker, price in (("FIR", 20.0), ("OAK", 75.0), ("YEW", 310.0)):
        for i in range(n):
            price *= math.exp(rnd.gauss(0, 0.015))
            rows.append((ticker, day(i), price, q_of(day(i)), day(i).year))
    return rows


def brute_portfolio(rows):
    """Mean log return of all tickers on each date but the first."""
    closes = {}
    for ticker, d, close, _, _ in rows:
        closes.setdefault(d, {})[ticker] = close
    dates = sorted(closes)
    return [(d, sum(math.log(closes[d][t] / closes[p][t]) for t in closes[d]) / len(closes[d])) for p, d in zip(dates, dates[1:])]


def brute_loss_quantiles(series, least):
    """For each date with ``least`` returns before it, the 99 % loss of up to 252 of them."""
    out = {}
    for i in range(least, len(series)):
        losses = sorted(-r for _, r in series[max(0, i - 252):i])
        out[series[i][0]] = losses[-(-99 * len(losses) // 100) - 1]
    return out


def test_portfolio_return_is_the_mean_over_tickers(spark):
    # One ticker doubles, then rests; the other rests, then falls to a third.
    rows = [("PINE", day(0), 8.0, 1, 2008), ("PINE", day(1), 16.0, 1, 2008), ("PINE", day(4), 16.0, 1, 2008),
            ("REED", day(0), 27.0, 1, 2008), ("REED", day(1), 27.0, 1, 2008), ("REED", day(4), 9.0, 1, 2008)]
    port = RT.portfolio_returns(RT.log_returns(spark.createDataFrame(rows, RISK))).orderBy("trade_date").collect()
    assert [r["PortfolioLogReturn"] for r in port] == pytest.approx([math.log(2) / 2, -math.log(3) / 2])


@pytest.mark.parametrize("figure", ["var", "svar", "both"])
def test_rolling_figures_match_brute_force(spark, figure):
    rows = wandering_prices(290, seed=41)
    series, expected = R.portfolio_series(spark.createDataFrame(rows, RISK)), brute_portfolio(rows)
    job = {"var": R.rolling_var, "svar": R.rolling_stressed_var, "both": R.var_svar}[figure]
    got = {r["trade_date"]: r for r in job(series).collect()}
    if figure != "svar":
        var = brute_loss_quantiles(expected, 252)
        assert {d: r["VaR1Day99Rolling"] for d, r in got.items()} == pytest.approx(var)
        assert {d: r["VaR10Day99Rolling"] for d, r in got.items()} == pytest.approx({d: v * math.sqrt(10) for d, v in var.items()})
    if figure != "var":
        svar = brute_loss_quantiles(expected, 20)
        assert figure == "both" or set(got) == set(svar)
        assert {d: r["SVaR1Day99Rolling"] for d, r in got.items()} == pytest.approx({d: svar[d] for d in got})


def test_null_and_zero_closes(spark):
    closes = [10.0, None, 12.0, 0.0, 5.0]
    rows = [("AAA", day(i).isoformat(), 1.0, c, 1, 2008) for i, c in enumerate(closes)]
    out = RT.log_returns(spark.createDataFrame(rows, PANEL)).orderBy("trade_date").collect()
    assert [r["trade_date"] for r in out] == [day(1), day(3), day(4)]
    assert [r["PrevClose"] for r in out] == [10.0, 12.0, 0.0]
    assert all(r["LogReturn"] is None for r in out)


def brute_log_returns(rows):
    """Sort each ticker's valid rows and take the previous row's close, row by row."""
    def iso(text):
        try:
            return len(text) == 10 and dt.date.fromisoformat(text)
        except (TypeError, ValueError):
            return False

    valid = [r for r in rows if r[0] is not None and iso(r[1])]
    out = []
    key = lambda r: (r[1], (0, 0) if r[3] is None else (1, r[3]), (0, 0) if r[2] is None else (1, r[2]), r[4], r[5])
    for t in {r[0] for r in valid}:
        series = sorted((r for r in valid if r[0] == t), key=key)
        for prev, cur in zip(series, series[1:]):
            if prev[3] is None:
                continue
            ratio = None if prev[3] == 0 or cur[3] is None else cur[3] / prev[3]
            lr = math.log(ratio) if ratio is not None and ratio > 0 else None
            out.append((t, dt.date.fromisoformat(cur[1]), cur[3], cur[4], cur[5], prev[3], lr))
    return sorted(out, key=repr)


def test_log_returns_match_brute_force_with_copies(spark):
    rnd = random.Random(7)
    rows = []
    for t in ("AAA", "BBB"):
        for i in range(40):
            d = day(i).isoformat()
            for _ in range(rnd.choice([1, 1, 2, 5])):
                close = rnd.choice([None, 0.0, -1.0, 10.0, 10.0, 11.0, 12.5])
                rows.append((t, d, rnd.choice([None, 9.0, 10.0]), close, rnd.choice([1, 2]), 2008))
    rows += [(None, day(1).isoformat(), 1.0, 1.0, 1, 2008), ("AAA", "2008/01/02", 1.0, 1.0, 1, 2008)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, PANEL).repartition(5)
    got = sorted((tuple(r) for r in RT.log_returns(df).collect()), key=repr)
    assert got == brute_log_returns(rows)


def test_expand_copies_splits_hot_rows(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0), ("d", 10)], "k string, copies long")
    out = expand_copies(df, "copies", chunk=3).groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in out} == {"a": 7, "b": 1, "d": 10}


def test_duplicate_dates_give_the_same_returns_in_any_order(spark):
    rows = [("AAA", day(i // 2).isoformat(), 1.0, 10.0 + (i % 3), 1, 2008) for i in range(30)]
    a = sorted(map(tuple, RT.log_returns(spark.createDataFrame(rows, PANEL)).collect()), key=repr)
    b = sorted(map(tuple, RT.log_returns(spark.createDataFrame(rows[::-1], PANEL).repartition(3)).collect()), key=repr)
    assert a == b


def test_one_label_per_date(spark):
    rows = [("AAA", day(0).isoformat(), 1.0, 10.0, 1, 2008), ("AAA", day(1).isoformat(), 1.0, 11.0, 1, 2008),
            ("BBB", day(1).isoformat(), 1.0, 11.0, 2, 2008), ("BBB", day(0).isoformat(), 1.0, 10.0, 1, 2008)]
    series = R.portfolio_series(spark.createDataFrame(rows, PANEL)).collect()
    assert len(series) == 1 and (series[0]["year"], series[0]["quarter"]) == (2008, 1)


@pytest.mark.parametrize("n,expected", [(20, 20), (99, 99), (100, 99), (200, 198), (252, 250)])
def test_nearest_rank_quantile(spark, n, expected):
    # Portfolio returns -1 ... -n give losses 1 ... n before the last date.
    series = spark.createDataFrame(
        [(day(i), 1, 2008, -float(i + 1)) for i in range(n)] + [(day(n), 1, 2008, 0.0)],
        "trade_date date, quarter int, year int, PortfolioLogReturn double",
    )
    out = R.var_svar(series, window=n, var_min_obs=n).collect()
    assert len(out) == 1 and out[0]["VaR1Day99Rolling"] == expected


@pytest.mark.parametrize("dates,rows", [(253, 0), (254, 1)])
def test_first_var_needs_254_price_dates(spark, dates, rows):
    panel = spark.createDataFrame(
        [("AAA", day(i).isoformat(), 1.0, 100.0 + (i % 7), 1, 2008) for i in range(dates)], PANEL
    )
    assert R.var_svar(R.portfolio_series(panel)).count() == rows


def test_stress_years_only_and_gap_crossing_svar(spark):
    rows = []
    start = dt.date(2007, 1, 1)
    i = 0
    d = start
    while d.year <= 2020:
        if d.weekday() < 5:
            rows.append(("AAA", d.isoformat(), 1.0, 100.0 + (i % 11) + (d.year - 2007), q_of(d), d.year))
            i += 1
        d += dt.timedelta(days=1)
    series = R.portfolio_series(spark.createDataFrame(rows, PANEL))
    out = R.var_svar(series).orderBy("trade_date").collect()
    assert {r["year"] for r in out} == {2008, 2020}
    stressed = R.stressed_returns(series).orderBy("trade_date").collect()
    first_2020 = next(i for i, r in enumerate(stressed) if r["year"] == 2020)
    window = [-r["PortfolioLogReturn"] for r in stressed[max(0, first_2020 - 252):first_2020] if r["PortfolioLogReturn"] is not None]
    assert all(r["year"] == 2008 for r in stressed[max(0, first_2020 - 252):first_2020])
    expected = sorted(window)[math.ceil(0.99 * len(window)) - 1]
    got = next(r for r in out if r["trade_date"] == stressed[first_2020]["trade_date"])
    assert got["SVaR1Day99Rolling"] == pytest.approx(expected)


def test_var_ignores_later_prices(spark):
    rows = [("AAA", day(i).isoformat(), 1.0, 100.0 + 5 * math.sin(i / 3), 1, 2008) for i in range(300)]
    base = {r["trade_date"]: r["VaR1Day99Rolling"] for r in R.var_svar(R.portfolio_series(spark.createDataFrame(rows, PANEL))).collect()}
    changed = rows[:280] + [(t, d, o, c * 3, q, y) for t, d, o, c, q, y in rows[280:]]
    after = {r["trade_date"]: r["VaR1Day99Rolling"] for r in R.var_svar(R.portfolio_series(spark.createDataFrame(changed, PANEL))).collect()}
    assert all(after[d] == base[d] for d in base if d <= day(280))


def test_rescaling_a_ticker_keeps_its_returns(spark):
    rows = [("AAA", day(i).isoformat(), 1.0, 50.0 + (i % 5), 1, 2008) for i in range(30)]
    scaled = [(t, d, o, c * 7.5, q, y) for t, d, o, c, q, y in rows]
    a = [r["LogReturn"] for r in RT.log_returns(spark.createDataFrame(rows, PANEL)).orderBy("trade_date").collect()]
    b = [r["LogReturn"] for r in RT.log_returns(spark.createDataFrame(scaled, PANEL)).orderBy("trade_date").collect()]
    assert a == pytest.approx(b)


def test_entity_var_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for t in ("AAA", "BBB"):
        price = 100.0
        for i in range(420):
            d = dt.date(2007, 6, 1) + dt.timedelta(days=i)
            price *= math.exp(rnd.gauss(0, 0.02))
            rows.append((t, d.isoformat(), 1.0, price, q_of(d), d.year))
            if i % 17 == 0:
                rows.append((t, d.isoformat(), 1.0, price * 1.01, q_of(d), d.year))
    got = {(r["ticker"], r["trade_date"]): r for r in R.entity_var(spark.createDataFrame(rows, PANEL)).collect()}
    expected = {}
    for t in ("AAA", "BBB"):
        daily = {}
        for r in rows:
            if r[0] == t:
                daily.setdefault(r[1], []).append(r[3])
        dates = sorted(daily)
        closes = [sum(daily[d]) / len(daily[d]) for d in dates]
        rets = [(dt.date.fromisoformat(dates[i]), math.log(closes[i] / closes[i - 1])) for i in range(1, len(dates))]
        for i, (d, _) in enumerate(rets):
            prior = [-r for _, r in rets[max(0, i - 252):i]]
            stressed = [-r for dd, r in rets[:i] if dd.year in (2008, 2020)][-252:]
            if len(prior) == 252 and d.year in (2008, 2020):
                v = sorted(prior)[math.ceil(0.99 * 252) - 1]
                s = sorted(stressed)[math.ceil(0.99 * len(stressed)) - 1] if len(stressed) >= 20 else None
                expected[(t, d)] = (v, s)
    assert set(got) == set(expected)
    for k, (v, s) in expected.items():
        assert got[k]["VaR1Day99Rolling"] == pytest.approx(v)
        assert (got[k]["SVaR1Day99Rolling"] is None) == (s is None)
        if s is not None:
            assert got[k]["SVaR1Day99Rolling"] == pytest.approx(s)
