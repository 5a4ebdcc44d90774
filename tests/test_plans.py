"""Plan checks: narrow scans, single passes, and no Python in the execution plans."""

import os

from pricelens.operators import quality as Q
from pricelens.operators import risk as R
from pricelens.plans.tables import panel


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text):
    return [line for line in text.splitlines() if "FileScan parquet" in line]


def test_consolidated_report_reads_panel_twice_at_most(spark, data_root):
    p = panel(spark, os.path.join(data_root, "sf0.001"))
    text = plan(Q.consolidated_report(p))
    assert 1 <= len(scans(text)) <= 2


def test_uniqueness_scan_reads_only_key_columns(spark, data_root):
    p = panel(spark, os.path.join(data_root, "sf0.001"))
    found = scans(plan(Q.uniqueness_report(p)))
    assert found and all("ReadSchema: struct<ticker:string,trade_date:string>" in s for s in found)


def test_no_python_in_risk_or_quality_plans(spark, data_root):
    p = panel(spark, os.path.join(data_root, "sf0.001"))
    for df in (Q.consolidated_report(p), R.var_svar(R.portfolio_series(p)), R.entity_var(p)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_year_filter_stays_above_the_windows(spark, data_root):
    p = panel(spark, os.path.join(data_root, "sf0.001"))
    found = scans(plan(R.var_svar(R.portfolio_series(p))))
    # The stress-year filter must apply after the windows, never to the scanned rows.
    assert found and all("In(year" not in s and "EqualTo(year" not in s for s in found)


def test_var_windows_hold_no_lists(spark, data_root):
    p = panel(spark, os.path.join(data_root, "sf0.001"))
    for df in (R.var_svar(R.portfolio_series(p)), R.entity_var(p)):
        assert "collect_list" not in plan(df)


def test_clean_series_orders_the_rows_once(spark, data_root):
    p = panel(spark, os.path.join(data_root, "sf0.001"))
    text = plan(R.clean_portfolio_series(R.clean_panel(p)))
    assert len(scans(text)) == 1 and text.count("Window [") == 1 and "Join" not in text
