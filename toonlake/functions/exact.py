"""Exact arithmetic helpers.

Averages of two-decimal scores often land exactly on a rounding tie, where binary doubles round
the wrong way. These helpers keep the value as an exact ratio of whole numbers (as
``DECIMAL(38,0)``) and round it half away from zero once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def cents(score: Column | str) -> Column:
    """A two-decimal score as a whole number of hundredths."""
    c = F.col(score) if isinstance(score, str) else score
    return F.round(c * 100).cast(WHOLE)


def _idiv(a: Column, b: Column) -> Column:
    """Floor division of non-negative whole decimals, exact."""
    return ((a - F.pmod(a, b)) / b).cast(WHOLE)


def half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Both inputs are whole numbers. Null when either is null or ``den`` is 0.
    """
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    scale = F.lit(10**places).cast(WHOLE)
    an, ad = F.abs(n), F.abs(d)
    q = _idiv(F.lit(2).cast(WHOLE) * an * scale + ad, F.lit(2).cast(WHOLE) * ad)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = sign * q.cast("double") / F.lit(float(10**places))
    return F.when(d != 0, value)


def truncate_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` truncated toward zero to ``places`` decimals, for non-negative inputs."""
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    scale = F.lit(10**places).cast(WHOLE)
    q = _idiv(n * scale, d)
    return F.when(d != 0, q.cast("double") / F.lit(float(10**places)))


def mean_half_up(total_units: Column, count: Column, unit_places: int, places: int) -> Column:
    """Mean of values held as whole ``10**-unit_places`` units, rounded half-up to ``places``."""
    return half_up_ratio(total_units, count.cast(WHOLE) * F.lit(10**unit_places).cast(WHOLE), places)
