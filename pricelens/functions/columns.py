"""Column helpers: quoting, missing values, NaN handling and ISO dates.

Two meanings of "missing" are used on purpose:

* *absent* (``is_present`` is false): NULL or one of the text spellings ``NULL``,
  ``Null``, ``null``. This is what the completeness section of the quality report
  counts, because text extracts write missing values that way.
* *missing* (``is_missing``): NULL, or NaN for floating point columns. This is what
  profiling counts; the text ``NULL`` is an ordinary value there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that completeness treats as missing, compared exactly.
MISSING_TEXT_TOKENS = ("NULL", "Null", "null")

# A date written exactly as YYYY-MM-DD (shape only; the day may not exist).
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col(name: str) -> Column:
    """Column by exact name, safe for names holding spaces, dots or slashes."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_float_type(dtype: T.DataType) -> bool:
    """True for float and double columns."""
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_numeric_type(dtype: T.DataType) -> bool:
    """True for any numeric column type."""
    return isinstance(dtype, T.NumericType)


def is_present(c: Column, tokens: tuple[str, ...] = MISSING_TEXT_TOKENS, dtype: T.DataType | None = None) -> Column:
    """True when the value is neither NULL nor one of ``tokens`` in its text form.

    The text form of a number, date or boolean never spells a token, so for
    columns of a known non-text type only NULL is tested and nothing is formatted.
    """
    if dtype is not None and not isinstance(dtype, T.StringType):
        if not any(t.strip().lstrip("+-").replace(".", "", 1).isdigit() for t in tokens):
            return c.isNotNull()
    return c.isNotNull() & ~c.cast("string").isin(*tokens)


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN for floating point columns."""
    if is_float_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column) -> Column:
    """The value with NaN replaced by NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def non_missing_value(c: Column, dtype: T.DataType) -> Column:
    """The value as a double with NULL and NaN both mapped to NULL."""
    if is_float_type(dtype):
        return nan_to_null(c.cast("double"))
    return c.cast("double")


def iso_date(c: Column) -> Column:
    """The date named by text written exactly as YYYY-MM-DD, or NULL.

    Text of another shape and impossible days such as 2019-02-30 give NULL.
    """
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def as_date(df: DataFrame, name: str) -> Column:
    """A date column from either a date column or ISO text."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return col(name)
    return iso_date(col(name))


def simple_type_name(dtype: T.DataType) -> str:
    """Short type name such as ``string``, ``double`` or ``int``."""
    return dtype.simpleString()
