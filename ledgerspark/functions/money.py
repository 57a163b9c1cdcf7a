"""Column expressions for money: finiteness, exact sums and half-even rounding.

Amounts are binary doubles. Those that a decimal with six fractional digits
holds without loss are summed as decimals, so the order in which partial
aggregates meet cannot move a total by a cent, and halves are then rounded to
even on the exact value. All others (1e23, or 1e-7) are summed as doubles
beside them. A money value is therefore a struct of two parts, ``exact`` and
``rest``, where ``rest`` is null unless such an amount occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(28,6)"
TOTAL_DECIMAL = "decimal(38,6)"


def is_finite(c: Column) -> Column:
    """True for a number that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def _money(exact: Column, rest: Column) -> Column:
    return F.struct(exact.alias("exact"), rest.alias("rest"))


def exact(c: Column) -> Column:
    """One finite double as a money value."""
    value = c.try_cast(MONEY_DECIMAL)
    fits = F.coalesce(value.cast("double") == c, F.lit(False))
    return _money(F.when(fits, value).cast(TOTAL_DECIMAL), F.when(~fits, c))


def add_up(m: Column, when: Column | None = None, over: WindowSpec | None = None) -> Column:
    """Sum of money values over the rows where ``when`` holds; null parts if there are none."""
    parts = [m["exact"], m["rest"]]
    if when is not None:
        parts = [F.when(when, part) for part in parts]
    sums = [F.sum(part) for part in parts]
    return _money(*(s if over is None else s.over(over) for s in sums))


def exact_sum(c: Column, when: Column | None = None, over: WindowSpec | None = None) -> Column:
    """Money sum of the finite doubles ``c`` over rows where ``when`` holds (null parts if none)."""
    return add_up(exact(c), when, over)


def as_double(m: Column) -> Column:
    """The value as a double; null when both parts are."""
    whole = m["exact"].cast("double")
    return F.when(m["rest"].isNull(), whole).otherwise(F.coalesce(whole, F.lit(0.0)) + m["rest"])


def rounded(m: Column, places: int = 2) -> Column:
    """The value rounded half to even, as a double."""
    return F.when(m["rest"].isNull(), round_even(m["exact"], places)).otherwise(
        round_even(as_double(m), places))


def minus(a: Column, b: Column) -> Column:
    """a - b, where a value without rows counts as zero."""
    zero = F.lit(0).cast(TOTAL_DECIMAL)
    rest = F.coalesce(a["rest"], F.lit(0.0)) - F.coalesce(b["rest"], F.lit(0.0))
    return _money(F.coalesce(a["exact"], zero) - F.coalesce(b["exact"], zero),
                  F.when(a["rest"].isNotNull() | b["rest"].isNotNull(), rest))


def times(m: Column, factor: str) -> Column:
    """The value times a decimal number, given as text."""
    digits = len(factor.replace(".", ""))
    number = F.lit(factor).cast(f"decimal({digits},{len(factor.partition('.')[2])})")
    return _money(m["exact"] * number, m["rest"] * float(factor))


def round_even(c: Column, places: int = 2) -> Column:
    """Round half to even and return a double."""
    return F.bround(c, places).cast("double")


def exact_mean(m: Column, count: Column) -> Column:
    """Money value of ``m`` / ``count``, null parts for a zero count.

    The operand types are chosen so Spark keeps 16 fractional digits in the
    quotient; a half cent is then still exactly a half when rounded. Totals
    too large for that type are divided as doubles.
    """
    quotient = F.when(m["rest"].isNull(), F.try_divide(m["exact"].try_cast("decimal(30,8)"),
                                                       count.cast("decimal(20,0)")))
    return _money(quotient, F.when(quotient.isNull(), F.try_divide(as_double(m), count.cast("double"))))
