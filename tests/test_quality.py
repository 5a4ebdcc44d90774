"""Quality report semantics on small rows built by the tests, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens.functions.rules import Rule, preset_rules
from pricelens.operators import quality as Q
from pricelens.schema import PanelColumns

DAY = dt.date(2026, 1, 2)
FULL = "ticker string, trade_date string, open_price double, close_price double, volume double, quarter int, year int"
NAN = float("nan")


def by_label(report):
    return {r["logical_attribute"]: (r["pass_count"], r["fail_count"]) for r in report.collect()}


def test_counts_of_present_and_total(spark):
    rows = [("KITE", 5.0, 1), ("null", None, 2), (None, 2.5, None), ("", 0.0, 4), ("nULL", 7.5, None)]
    df = spark.createDataFrame(rows, "ticker string, volume double, quarter int")
    assert Q.present_counts(df).first().asDict() == {"ticker": 3, "volume": 4, "quarter": 3}
    assert Q.total_counts(df).first().asDict() == {"ticker": 5, "volume": 5, "quarter": 5}


def test_text_null_spellings_are_absent_but_others_present(spark):
    df = spark.createDataFrame([("NULL",), ("Null",), ("null",), ("nULL",), ("",), (None,)], "t string")
    assert Q.present_counts(df).first()["t"] == 2


def test_transpose_keeps_names_and_rejects_mixed_types(spark):
    df = spark.createDataFrame([(0, 318, None)], "`gross margin (%)` bigint, volume bigint, `prior close` bigint")
    rows = {r["LogicalAttribute"]: r["val"] for r in Q.transpose(df).collect()}
    assert rows == {"gross margin (%)": 0, "volume": 318, "prior close": None}
    mixed = spark.createDataFrame([(3, "three")], "counted bigint, note string")
    with pytest.raises(ValueError):
        Q.transpose(mixed)


def test_completeness_pass_fail_and_wholly_missing_column(spark):
    rows = [("OAK", 1, None), ("Null", 2, None), ("ELM", None, None), (None, 4, None)]
    df = spark.createDataFrame(rows, "ticker string, quarter int, return_on_assets double")
    assert by_label(Q.completeness_report(df, DAY)) == {"ticker": (2, 2), "quarter": (3, 1), "return_on_assets": (0, 4)}


def test_empty_table_gives_zero_counts_and_null_percentages(spark):
    df = spark.createDataFrame([], FULL)
    for report in (Q.completeness_report(df, DAY), Q.uniqueness_report(df, DAY), Q.validity_report(df, DAY)):
        for r in report.collect():
            assert (r["pass_count"], r["fail_count"], r["total_count"]) == (0, 0, 0)
            assert r["percentage_pass"] is None and r["percentage_fail"] is None


def test_uniqueness_counts_repeated_keys_not_rows(spark):
    # Three keys stand on more than one of the seven rows, one of them without a ticker.
    rows = [("IVY", "2011-05-02", 8.0)] * 2 + [("YEW", "2011-05-02", 1.0)] * 2
    rows += [("IVY", "2011-05-03", 8.0), (None, "2011-05-04", 1.0), (None, "2011-05-04", 2.0)]
    df = spark.createDataFrame(rows, "ticker string, trade_date string, close_price double")
    r = Q.uniqueness_report(df, DAY).first()
    assert (r["logical_attribute"], r["pass_count"], r["fail_count"]) == ("ticker + trade_date", 4, 3)


def test_validity_rules(spark):
    rows = [
        ("QRTZ", "2014-06-30", 40.0, 42.5, 1800.0, 2, 2014),   # passes every rule
        ("qrtz", "2014-07-01", 42.5, 64.0, 0.0, 3, 2014),      # lower case; up by 50.6 %
        ("LUMEN", "2014-07-02", 0.0, 6.0, 250.0, 0, 1998),     # no change can be told from an open of zero
        ("LUMEN", "2014-07-03", 6.0, -6.5, -1.0, 3, 2014),
        (None, None, None, 7.0, None, None, None),
    ]
    got = by_label(Q.validity_report(spark.createDataFrame(rows, FULL), DAY))
    assert got == {
        "ticker format (^[A-Z]+$)": (3, 2),
        "quarter range [1-4]": (3, 2),
        "year range [2000-2025]": (3, 2),
        "open_price > 0": (3, 2),
        "close_price > 0": (4, 1),
        "volume >= 0": (3, 2),
        "Price change < 50%": (1, 4),
    }


def test_conformity_rules(spark):
    rows = [
        ("Q", "1999-12-31", 3.0, 3.1, NAN, 4, 1999),
        ("HARBOR", "2012-2-9", 3.1, NAN, 10.0, 1, 2012),
        ("", "2012-02-10 00:00:00", NAN, NAN, 11.0, 1, 2012),
        ("MESA", "2012-02-13", None, 3.3, 12.0, 1, 2012),      # a missing price is not NaN
        ("MESAS", "2012/02/14", 3.3, 3.3, 12.0, 1, 2012),
    ]
    got = by_label(Q.conformity_report(spark.createDataFrame(rows, FULL), DAY))
    assert got == {
        "trade_date format (YYYY-MM-DD)": (2, 3),
        "ticker length (1-5 chars)": (3, 2),
        "open_price (no NaN)": (4, 1),
        "close_price (no NaN)": (3, 2),
        "volume (no NaN)": (4, 1),
    }


def test_nan_and_null_edge_semantics(spark):
    rows = [
        ("AAA", "2020-13-45", NAN, 1.0, 1.0, 1, 2020),   # shape-only date passes; NaN open passes > 0
        ("BRK.B", "2020-01-01\n", None, 1.0, 1.0, 1, 2020),  # dot fails the ticker shape; newline fails the date shape
    ]
    df = spark.createDataFrame(rows, FULL)
    v, c = by_label(Q.validity_report(df, DAY)), by_label(Q.conformity_report(df, DAY))
    assert v["open_price > 0"] == (1, 1)
    assert v["Price change < 50%"] == (0, 2)
    assert v["ticker format (^[A-Z]+$)"] == (1, 1)
    assert c["open_price (no NaN)"] == (1, 1)
    assert c["trade_date format (YYYY-MM-DD)"] == (1, 1)


def test_percentages_round_half_up_exactly(spark):
    # 1 of 8 rows is 12.5%; 1 of 3 is 33.3333%; 2 of 3 is 66.6667%.
    df = spark.createDataFrame([("A",)] + [(None,)] * 7, "t string")
    r = Q.completeness_report(df, DAY).first()
    assert r["percentage_pass"] == Decimal("12.5000") and r["percentage_fail"] == Decimal("87.5000")
    df3 = spark.createDataFrame([("A",), (None,), ("B",)], "t string")
    r3 = Q.completeness_report(df3, DAY).first()
    assert r3["percentage_pass"] == Decimal("66.6667") and r3["percentage_fail"] == Decimal("33.3333")


def test_consolidated_report_order_and_law(spark):
    rows = [
        ("FERN", "2003-03-14", 12.0, 12.5, 900.0, 1, 2003),
        ("MOSS", "2017-11-30", 80.25, 79.0, 0.0, 4, 2017),
        ("FERN", "2003-03-17", 12.5, 11.75, 450.0, 0, 2003),
    ]
    report = Q.consolidated_report(spark.createDataFrame(rows, FULL), DAY).collect()
    assert [r["check_type"] for r in report] == ["Completeness"] * 7 + ["Uniqueness"] + ["Validity"] * 7 + ["Conformity"] * 5
    assert [r["logical_attribute"] for r in report if r["fail_count"]] == ["quarter range [1-4]"]
    assert all(r["pass_count"] + r["fail_count"] == r["total_count"] == 3 for r in report)
    assert all(r["date_checked"] == DAY for r in report)


def test_custom_rules_and_duplicate_labels(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "x int")
    rules = [Rule("x > 2", "Validity", F.col("x") > 2), Rule("x known", "Completeness", F.col("x").isNotNull())]
    assert by_label(Q.rule_report(df, rules, DAY)) == {"x > 2": (1, 2), "x known": (2, 1)}
    with pytest.raises(ValueError):
        Q.rule_report(df, rules + [Rule("x > 2", "Validity", F.col("x") > 3)], DAY)


def test_rule_labels_follow_column_names(spark):
    cols = PanelColumns(ticker="Ticker", date="Date", open="Open", close="Close", volume="Volume")
    labels = [r.label for r in preset_rules(cols)]
    assert labels[0] == "Ticker format (^[A-Z]+$)" and "Close > 0" in labels and "Date format (YYYY-MM-DD)" in labels


def test_violation_rows_agree_with_fail_counts(spark):
    rows = [
        ("GOOD", "2021-01-01", 1.0, 1.2, 0.0, 1, 2021),
        ("bad", "2021/01/02", 1.0, 0.1, -5.0, 5, 1999),
        ("GOOD", "2021-01-03", NAN, 1.0, 10.0, 2, 2021),
        ("GOOD", "2021-01-03", NAN, 1.0, 10.0, 2, 2021),
    ]
    df = spark.createDataFrame(rows, FULL)
    violations = Q.rule_violation_rows(df).collect()
    report = by_label(Q.rule_report(df, preset_rules(), DAY))
    for label, (_, fail) in report.items():
        assert sum(label in r["failed_rules"] for r in violations) == fail
    assert Q.clean_rows(df).count() + len(violations) == df.count()


def test_scorecard_and_calendar_conflicts(spark):
    rows = [
        ("AAA", "2020-01-02", 1.0, 1.0, 1.0, 1, 2020),
        ("AAA", "2020-01-02", 1.0, None, 1.0, 2, 2020),
        ("AAA", None, 1.0, NAN, 1.0, 1, 2020),
        ("AAA", None, 1.0, 1.0, 1.0, 1, 2020),
        (None, "2020-04-01", 1.0, 1.0, 1.0, 1, 2019),
    ]
    df = spark.createDataFrame(rows, FULL)
    card = {r["ticker"]: r for r in Q.ticker_quality_scorecard(df).collect()}
    assert (card["AAA"]["rows"], card["AAA"]["missing_close"], card["AAA"]["repeated_dates"]) == (4, 2, 2)
    assert card[None]["rows"] == 1
    conflicts = {r["trade_date"]: r for r in Q.calendar_conflicts(df).collect()}
    assert conflicts[dt.date(2020, 1, 2)]["n_labels"] == 2 and conflicts[dt.date(2020, 1, 2)]["n_mismatched"] == 1
    assert conflicts[dt.date(2020, 4, 1)]["n_mismatched"] == 1


def test_report_trend_picks_the_last_run_and_keeps_both_sides(spark):
    from decimal import Decimal as D

    hist_schema = ("run_id bigint, logical_attribute string, pass_count bigint, fail_count bigint, total_count bigint, "
                   "percentage_pass decimal(10,4), percentage_fail decimal(10,4), check_type string, date_checked date")
    history = spark.createDataFrame(
        [
            (1, "ticker", 9, 1, 10, D("90"), D("10"), "Completeness", dt.date(2025, 1, 1)),
            (2, "ticker", 8, 2, 10, D("80"), D("20"), "Completeness", dt.date(2025, 1, 2)),
            (3, "ticker", 7, 3, 10, D("70"), D("30"), "Completeness", dt.date(2025, 1, 2)),
            (3, "old rule", 7, 3, 10, D("70"), D("30"), "Validity", dt.date(2025, 1, 2)),
            (4, "ticker", 1, 9, 10, D("10"), D("90"), "Completeness", dt.date(2027, 1, 1)),
        ],
        hist_schema,
    )
    current = Q.completeness_report(spark.createDataFrame([("A",), (None,)], "ticker string"), DAY)
    got = {(r["check_type"], r["logical_attribute"]): r for r in Q.report_trend(current, history, DAY).collect()}
    assert got[("Completeness", "ticker")]["previous_fail_pct"] == D("30.0000")
    assert got[("Completeness", "ticker")]["change_pct"] == 20.0
    assert got[("Validity", "old rule")]["current_fail_pct"] is None and got[("Validity", "old rule")]["change_pct"] is None
    empty = Q.report_trend(current, history.where("run_id > 3"), DAY).collect()
    assert [r["previous_fail_pct"] for r in empty] == [None]
