"""Row rules: a label, a quality dimension and a boolean condition.

A row passes a rule only when its condition is TRUE; FALSE and NULL both fail.
The preset rules score ticker shape, calendar labels, price signs, date shape,
ticker length and NaN prices.  Labels are output values and name the checked
columns, so a panel with other column names gets matching labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.columns import col
from pricelens.schema import DEFAULT_COLUMNS, PanelColumns

VALIDITY = "Validity"
CONFORMITY = "Conformity"
COMPLETENESS = "Completeness"
UNIQUENESS = "Uniqueness"

# Shape of a ticker: upper-case Latin letters only, the whole text.
TICKER_SHAPE = r"^[A-Z]+\z"
# Shape of a date written as YYYY-MM-DD, the whole text.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class Rule:
    """A labelled row condition belonging to one quality dimension."""

    label: str
    check_type: str
    condition: Column

    def passed(self) -> Column:
        """TRUE for passing rows and FALSE otherwise, never NULL."""
        return F.coalesce(self.condition, F.lit(False))


def pattern_rule(label: str, check_type: str, c: Column, pattern: str) -> Rule:
    """Passes when the value's text matches ``pattern``."""
    return Rule(label, check_type, c.cast("string").rlike(pattern))


def set_rule(label: str, check_type: str, c: Column, values) -> Rule:
    """Passes when the value is one of ``values``."""
    return Rule(label, check_type, c.isin(*values))


def range_rule(label: str, check_type: str, c: Column, low, high) -> Rule:
    """Passes when the value lies in [low, high]."""
    return Rule(label, check_type, c.between(low, high))


def length_rule(label: str, check_type: str, c: Column, low: int, high: int) -> Rule:
    """Passes when the text length lies in [low, high]."""
    return Rule(label, check_type, F.length(c).between(low, high))


def greater_rule(label: str, check_type: str, c: Column, bound, inclusive: bool = False) -> Rule:
    """Passes when the value is above ``bound`` (or at least ``bound`` when inclusive)."""
    return Rule(label, check_type, c >= bound if inclusive else c > bound)


def not_nan_rule(label: str, check_type: str, c: Column) -> Rule:
    """Passes unless the value is NaN; NULL passes."""
    return Rule(label, check_type, ~F.isnan(c))


def relative_change_rule(label: str, check_type: str, base: Column, other: Column, limit: float) -> Rule:
    """Passes when base > 0 and |base - other| / base < limit; NaN fails."""
    return Rule(label, check_type, (base > 0) & (F.try_divide(F.abs(base - other), base) < limit))


def validity_rules(
    cols: PanelColumns = DEFAULT_COLUMNS,
    quarters=(1, 2, 3, 4),
    years=(2000, 2025),
    max_price_change: float = 0.5,
) -> list[Rule]:
    """The seven validity rules: ticker shape, calendar labels, price signs, price change."""
    low, high = years
    return [
        pattern_rule(f"{cols.ticker} format (^[A-Z]+$)", VALIDITY, col(cols.ticker), TICKER_SHAPE),
        set_rule(f"{cols.quarter} range [{min(quarters)}-{max(quarters)}]", VALIDITY, col(cols.quarter), quarters),
        range_rule(f"{cols.year} range [{low}-{high}]", VALIDITY, col(cols.year), low, high),
        greater_rule(f"{cols.open} > 0", VALIDITY, col(cols.open), 0),
        greater_rule(f"{cols.close} > 0", VALIDITY, col(cols.close), 0),
        greater_rule(f"{cols.volume} >= 0", VALIDITY, col(cols.volume), 0, inclusive=True),
        relative_change_rule(
            f"Price change < {round(max_price_change * 100)}%", VALIDITY,
            col(cols.open), col(cols.close), max_price_change,
        ),
    ]


def conformity_rules(cols: PanelColumns = DEFAULT_COLUMNS, max_ticker_length: int = 5) -> list[Rule]:
    """The five conformity rules: date shape, ticker length and NaN prices."""
    return [
        pattern_rule(f"{cols.date} format (YYYY-MM-DD)", CONFORMITY, col(cols.date), DATE_SHAPE),
        length_rule(f"{cols.ticker} length (1-{max_ticker_length} chars)", CONFORMITY,
                    col(cols.ticker), 1, max_ticker_length),
        not_nan_rule(f"{cols.open} (no NaN)", CONFORMITY, col(cols.open)),
        not_nan_rule(f"{cols.close} (no NaN)", CONFORMITY, col(cols.close)),
        not_nan_rule(f"{cols.volume} (no NaN)", CONFORMITY, col(cols.volume)),
    ]


def preset_rules(cols: PanelColumns = DEFAULT_COLUMNS) -> list[Rule]:
    """Validity rules followed by conformity rules, twelve in all."""
    return validity_rules(cols) + conformity_rules(cols)


def check_unique_labels(rules: list[Rule]) -> None:
    """Raise ValueError when two rules share a label."""
    labels = [r.label for r in rules]
    repeated = sorted({label for label in labels if labels.count(label) > 1})
    if repeated:
        raise ValueError(f"duplicate rule labels: {repeated}")


def passes_all(rules: list[Rule]) -> Column:
    """TRUE when the row passes every rule."""
    return reduce(lambda a, b: a & b, [r.passed() for r in rules], F.lit(True))


def fails_any(rules: list[Rule]) -> Column:
    """TRUE when the row fails at least one rule."""
    return ~passes_all(rules)


def failed_labels(rules: list[Rule]) -> Column:
    """Array of the labels of the rules the row fails, in rule order."""
    labels = F.array(*[F.when(~r.passed(), F.lit(r.label)) for r in rules])
    return F.filter(labels, lambda x: x.isNotNull())
