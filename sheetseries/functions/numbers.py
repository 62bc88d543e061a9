"""Number rules: strict decimal parsing and the two-decimal mean used by every statistic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from .text import col_

# A finite decimal literal: optional sign, digits with an optional point, optional exponent.
# Thousands separators, percent signs, NaN, inf and type suffixes are not numbers.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def parse_number(c) -> Column:
    """The text, trimmed, as a double when it is a finite decimal literal, else NULL."""
    # One search for each text: it takes the literal out of the white space, or gives an empty text, which is no number.
    value = F.regexp_extract(col_(c), rf"(?U)^\s*({DECIMAL_TEXT[1:-1]})\s*$", 1).try_cast("double")
    return F.when(F.abs(value) < F.lit(_INF), value)


def mean2(c, window: WindowSpec | None = None) -> Column:
    """Aggregate: the mean rounded to two decimals, ties to even, computed exactly.

    Each value is taken exactly to 8 decimals and summed as a decimal, so the
    rounding does not depend on summation order or on binary fractions.  Any
    +inf value makes the mean +inf (and -inf, without +inf, makes it -inf).
    A group whose sum does not fit the decimal falls back to the double mean.
    With ``window`` the same mean is computed as a window aggregate.
    """

    def agg(column: Column) -> Column:
        return column.over(window) if window is not None else column

    v = col_(c)
    finite = F.when(F.abs(v) < F.lit(_INF), v)
    as_dec = finite.try_cast("decimal(28,8)")
    total = agg(F.try_sum(as_dec)).try_cast("decimal(28,8)")
    n = agg(F.count(finite))
    exact = F.bround(total / n.cast("decimal(20,0)"), 2).cast("double")
    fallback = F.rint(agg(F.avg(finite)) * 100) / 100
    usable = (agg(F.count(as_dec)) == n) & total.isNotNull()
    return (
        F.when(agg(F.max(F.when(v == F.lit(_INF), 1))) == 1, F.lit(_INF))
        .when(agg(F.max(F.when(v == F.lit(-_INF), 1))) == 1, F.lit(-_INF))
        .when(n == 0, F.lit(None).cast("double"))
        .when(usable, exact)
        .otherwise(fallback)
    )
