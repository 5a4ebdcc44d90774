"""Tail risk, capital, portfolios and trading patterns on small rows with results worked out by hand."""

import datetime as dt
import math
import uuid

import pytest

from pricelens.operators import holdings as H
from pricelens.operators import risk as R
from pricelens.operators import tail_risk as TR
from pricelens.operators import trading as TD

PANEL = "ticker string, trade_date string, close_price double, volume double"
NAN = float("nan")


def day(i):
    return dt.date(2008, 1, 1) + dt.timedelta(days=i)


def test_expected_shortfall_averages_the_losses_beyond_var(spark):
    # Losses 1 to 252, then one more day: VaR is the 250th, 251 and 252 lie beyond.
    rows = [(day(i), 1, 2008, -float(i + 1)) for i in range(253)]
    series = spark.createDataFrame(rows, "trade_date date, quarter int, year int, PortfolioLogReturn double")
    (got,) = TR.expected_shortfall(series).collect()
    assert (got["trade_date"], got["VaR1Day99Rolling"], got["ES1Day99Rolling"]) == (day(252), 250.0, 251.5)
    assert got["SES10Day99Rolling"] == pytest.approx(math.sqrt(10) * 251.5)


def test_few_stressed_losses_leave_nothing_beyond_svar(spark):
    rows = [(day(i), 1, 2008 if i >= 230 else 2007, -float(i + 1)) for i in range(253)]
    series = spark.createDataFrame(rows, "trade_date date, quarter int, year int, PortfolioLogReturn double")
    (got,) = TR.expected_shortfall(series).collect()
    assert got["SVaR1Day99Rolling"] == got["SES1Day99Rolling"] == 252.0


@pytest.mark.parametrize("breaches,multiplier", [(4, 3.0), (5, 3.4), (9, 3.85), (12, 4.0)])
def test_capital_multiplier_follows_the_backtest(spark, breaches, multiplier):
    # Day 0 is a breach too but lies more than 250 rows before the last day.
    rows = [(day(i), -2.0 if i <= breaches else 0.0, 1.0, 10.0, 20.0 if i == 0 else None) for i in range(252)]
    series = spark.createDataFrame(rows, "trade_date date, PortfolioLogReturn double, VaR1Day99Rolling double, VaR10Day99Rolling double, SVaR10Day99Rolling double")
    got = {r["trade_date"]: r for r in TR.market_risk_capital(series).collect()}
    assert set(got) == {day(250), day(251)}
    last = got[day(251)]
    assert (last["exceptions"], last["multiplier"]) == (breaches, pytest.approx(multiplier))
    assert last["capital"] == pytest.approx(multiplier * 30.0)


def test_breach_contributions_add_up(spark):
    groups = spark.createDataFrame(
        [("A", day(0), -0.3, 2), ("B", day(0), 0.1, 1), ("C", day(0), None, 1), ("A", day(1), 0.2, 1)],
        "ticker string, trade_date date, LogReturn double, copies long")
    var = spark.createDataFrame([(day(0), -0.5 / 3, 0.1), (day(1), 0.2, 0.1)], "trade_date date, PortfolioLogReturn double, VaR1Day99Rolling double")
    got = {r["ticker"]: r["contribution"] for r in TR.breach_drivers(groups, var).collect()}
    assert got == {"A": pytest.approx(-0.2), "B": pytest.approx(0.1 / 3)}


def members(spark):
    # Row 2 repeats row 1, rows 3 and 4 are one split position; the rest is invalid.
    rows = [(1, "A", 1.0), (1, "A", 1.0), (1, "B", 1.0), (1, "B", 2.0), (1, None, 5.0), (1, "C", NAN), (1, "C", -1.0), (1, "C", math.inf), (2, "Z", 7.0)]
    return spark.createDataFrame(rows, "portfolio_id long, ticker string, weight double")


def test_holdings_count_copies_once_and_add_split_positions(spark):
    got = {(r["portfolio_id"], r["ticker"]): r["weight_share"] for r in H.holdings(members(spark)).collect()}
    assert got == {(1, "A"): 0.25, (1, "B"): 0.75, (2, "Z"): 1.0}


def test_portfolio_var_weights_and_coverage(spark):
    returns = [("A", day(i), -0.01 * (i % 7)) for i in range(254)] + [("B", day(253), 0.04)]
    got = H.portfolio_var(members(spark), spark.createDataFrame(returns, "ticker string, trade_date date, r double")).orderBy("trade_date").collect()
    assert [r["trade_date"] for r in got] == [day(252), day(253)]
    assert [r["weight_covered"] for r in got] == [0.25, 1.0]
    assert got[1]["PortfolioLogReturn"] == pytest.approx(0.25 * -0.01 * (253 % 7) + 0.75 * 0.04)
    assert got[1]["VaR1Day99Rolling"] == pytest.approx(0.06)


def test_uncovered_holdings_name_the_reason(spark):
    panel = spark.createDataFrame([("A", "2020-01-01", 1.0, 1.0), ("A", "2020-01-01", 2.0, 1.0), ("A", "2020-01-02", NAN, 1.0)], PANEL)
    got = {r["ticker"]: (r["observations"], r["reason"]) for r in H.uncovered_holdings(members(spark), panel, min_observations=1).collect()}
    assert got == {"B": (0, "no_prices"), "Z": (0, "no_prices")}
    got = {r["ticker"]: (r["observations"], r["reason"]) for r in H.uncovered_holdings(members(spark), panel, min_observations=2).collect()}
    assert got["A"] == (1, "short_history")


def prices(spark, closes, volumes=None):
    rows = [("A", f"2020-01-{i + 1:02d}", c, (volumes or [1.0] * len(closes))[i]) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, PANEL)


def test_price_spikes_find_misprints_but_no_new_levels(spark):
    assert TD.price_spikes(prices(spark, [10.0, 10.0, 30.0, 30.0, NAN, 30.0])).count() == 0
    misprint = prices(spark, [10.0, 10.0, 100.0, 10.0, 10.0])
    (got,) = TD.price_spikes(misprint).collect()
    assert tuple(got) == ("A", dt.date(2020, 1, 3), 100.0, 10.0, 9.0)


def test_missing_sessions_lie_between_a_tickers_dates(spark):
    rows = [("A", f"2020-01-0{i}", None, None) for i in (1, 2, 3, 4, 5)] + [("B", f"2020-01-0{i}", None, None) for i in (2, 2, 4)]
    got = TD.missing_sessions(spark.createDataFrame(rows + [(None, "2020-01-03", 1.0, 1.0), ("B", "03/01/2020", 1.0, 1.0)], PANEL)).collect()
    assert [tuple(r) for r in got] == [("B", dt.date(2020, 1, 2), dt.date(2020, 1, 4), 1)]


def test_liquidity_by_hand(spark):
    (got,) = TD.liquidity_profile(prices(spark, [10.0, 20.0, 10.0, NAN], [5.0, 0.0, 2.0, 1.0])).collect()
    assert tuple(got) == ("A", 2020, 3, 1, pytest.approx(70 / 3), pytest.approx(0.5 / 20))


def test_performance_by_hand(spark):
    (got,) = TD.performance_report(prices(spark, [8.0, 16.0, 4.0])).collect()
    assert got["returns"] == 2 and got["max_drawdown"] == 0.75
    assert got["annual_return"] == pytest.approx(252 * -math.log(2) / 2)
    steady = TD.performance_report(prices(spark, [8.0, 8.0, 8.0])).collect()[0]
    assert steady["annual_volatility"] == 0 and steady["return_to_risk"] is None


def test_entity_backtest_counts_own_breaches(spark):
    # The ticker rests for 253 days, then halves: one breach of a VaR of zero.
    rows = [("A", str(day(i)), 10.0 if i < 254 else 5.0, 1.0) for i in range(255)]
    (got,) = R.entity_var_backtest(spark.createDataFrame(rows, PANEL)).collect()
    assert tuple(got) == ("A", 2008, 2, 1, 0.5)
