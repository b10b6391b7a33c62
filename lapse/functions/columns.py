"""Column expressions shared by the checks, the cleaning step and scoring.

Every helper returns a ``Column`` built from Spark's built-in functions, so
the work stays inside whole-stage code generation; none of them needs a
Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain decimal number text: optional sign, digits with an optional point
# and fraction (or a point and digits), optional exponent. Surrounding
# white space is allowed and ignored.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
BLANK_TEXT = r"^\s*\z"


def exact_pattern(pattern: str) -> str:
    """Anchor a ``^...$`` pattern at the very end of the text.

    Java's ``$`` also matches before a final line break, so ``'1234-ABCDE\\n'``
    would pass; ``\\z`` does not allow that.
    """
    body = pattern[1:] if pattern.startswith("^") else pattern
    body = body[:-1] if body.endswith("$") else body
    return "^(?:" + body + r")\z"


def matches(c: Column, pattern: str) -> Column:
    """True when the whole text matches; null text never matches."""
    return F.coalesce(c.rlike(exact_pattern(pattern)), F.lit(False))


def dtype_of(df: DataFrame, name: str) -> T.DataType | None:
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    return None


def is_text(dtype: T.DataType | None) -> bool:
    return isinstance(dtype, T.StringType)


def is_fractional(dtype: T.DataType | None) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def numeric_value(df: DataFrame, name: str) -> Column:
    """The column read as a double: text that is not a plain number, blank
    text, null and NaN all become null."""
    dtype = dtype_of(df, name)
    c = F.col(name)
    if is_text(dtype):
        trimmed = F.regexp_replace(c, r"^\s+|\s+\z", "")
        return F.when(c.rlike(NUMBER_TEXT), trimmed.try_cast("double"))
    value = c.cast("double")
    if is_fractional(dtype) or isinstance(dtype, T.DecimalType):
        return F.when(~F.isnan(value), value)
    return value


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, NaN, empty or white-space-only."""
    dtype = dtype_of(df, name)
    c = F.col(name)
    if is_text(dtype):
        return c.isNull() | c.rlike(BLANK_TEXT)
    if is_fractional(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_unparsable(df: DataFrame, name: str) -> Column:
    """Present text that does not read as a number (never true for a
    numeric column)."""
    dtype = dtype_of(df, name)
    c = F.col(name)
    if is_text(dtype):
        return c.isNotNull() & ~c.rlike(BLANK_TEXT) & ~c.rlike(NUMBER_TEXT)
    return F.lit(False)


def yes_no(condition: Column) -> Column:
    """'Yes' when the condition holds, 'No' otherwise (null included)."""
    return F.when(F.coalesce(condition, F.lit(False)), F.lit("Yes")).otherwise(F.lit("No"))


def equals(c: Column, value) -> Column:
    """Exact equality where null never matches."""
    return F.coalesce(c == F.lit(value), F.lit(False))


def count_if(condition: Column) -> Column:
    return F.count_if(condition)


def unstack(wide: DataFrame, rows) -> DataFrame:
    """One output row per entry of ``rows`` (each a list of aliased columns
    over the one-row table ``wide``).

    The rows are built as one array of structs and exploded, so the
    aggregation behind ``wide`` is planned and run once; a union of one
    select per output row would plan it once per row."""
    return wide.select(F.inline(F.array(*[F.struct(*r) for r in rows])))


def row_key(df: DataFrame) -> Column:
    """128 bits that tell the rows of ``df`` apart, nulls included.

    Among 10 ** 13 different rows, two share a key with a chance below one in
    a million million."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.concat(F.lit(""), *[F.when(c.isNull(), "1").otherwise("0") for c in columns])  # hashes pass over nulls
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit("second"), nulls, *columns).alias("b"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is zero or null."""
    return F.when(den != 0, num / den)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """(n, r) over rows where both are non-null; r is null when n < 2 or
    either side is constant."""
    both = x.isNotNull() & y.isNotNull()
    xm = F.when(both, x)
    ym = F.when(both, y)
    n = F.count(xm)
    sx = F.stddev_pop(xm)
    sy = F.stddev_pop(ym)
    r = F.when((n >= 2) & (sx > 0) & (sy > 0), F.covar_pop(xm, ym) / (sx * sy))
    return n, r


def code_point_sorted(c: Column) -> Column:
    """Sort an array of strings by code point (Spark compares UTF-8 bytes,
    which gives the same order)."""
    return F.array_sort(c)
