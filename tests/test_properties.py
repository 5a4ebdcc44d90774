"""Properties that must hold for any panel: count laws and independence from row order and partitioning."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelens.operators import quality as Q
from pricelens.operators import returns as RT

FULL = "ticker string, trade_date string, open_price double, close_price double, volume double, quarter int, year int"
DAY = dt.date(2026, 1, 2)

tickers = st.sampled_from(["AAA", "BBB", "bad", "NULL", "", "TOOLONG", None])
dates = st.sampled_from(["2020-01-02", "2020-01-03", "2020/01/04", "2019-02-30", None])
prices = st.sampled_from([1.0, 2.5, 0.0, -1.0, math.nan, None])
rows = st.lists(
    st.tuples(tickers, dates, prices, prices, prices, st.sampled_from([1, 4, 5, None]), st.sampled_from([1999, 2020, None])),
    max_size=30,
)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_report_laws_and_partition_independence(spark, data):
    df = spark.createDataFrame(data, FULL)
    report = Q.consolidated_report(df, DAY).collect()
    assert all(r["pass_count"] + r["fail_count"] == r["total_count"] == len(data) for r in report)
    again = Q.consolidated_report(spark.createDataFrame(list(reversed(data)), FULL).repartition(3), DAY)
    assert [tuple(r) for r in report] == [tuple(r) for r in again.collect()]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_log_returns_ignore_row_order(spark, data):
    a = RT.log_returns(spark.createDataFrame(data, FULL))
    b = RT.log_returns(spark.createDataFrame(list(reversed(data)), FULL).repartition(4))
    assert repr(sorted_rows(a)) == repr(sorted_rows(b))
    kept = [r for r in data if r[0] is not None and r[1] in ("2020-01-02", "2020-01-03")]
    assert a.count() <= len(kept)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_portfolio_from_counts_equals_portfolio_from_rows(spark, data):
    panel = spark.createDataFrame(data, FULL)
    from_counts = {r[0]: r[1] for r in RT.portfolio_returns(RT.log_return_groups(panel)).collect()}
    from_rows = {r[0]: r[1] for r in RT.portfolio_returns(RT.log_returns(panel)).collect()}
    assert set(from_counts) == set(from_rows)
    for d, value in from_rows.items():
        other = from_counts[d]
        assert (value is None and other is None) or math.isclose(value, other, rel_tol=1e-12, abs_tol=1e-12)
