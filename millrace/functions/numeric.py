"""Exact rounding and guarded arithmetic.

Means and percentages are computed from exact decimal sums and counts and rounded half-up
(away from zero) once, so results do not depend on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT = "decimal(20,0)"


def avg_half_up(col: Column | str, scale: int) -> Column:
    """Aggregate: mean of the non-null values rounded half-up to ``scale`` places, as double.

    ``col`` must be a decimal (or integer) column; null when it has no non-null value.
    """
    c = F.col(col) if isinstance(col, str) else col
    mean = F.try_divide(F.sum(c), F.count(c).cast(_COUNT))
    return F.round(mean, scale).cast("double")


def pct_half_up(part: Column, whole: Column, scale: int, empty: float | None = 0.0) -> Column:
    """``100 * part / whole`` rounded half-up; ``empty`` when ``whole`` is zero."""
    ratio = F.try_divide(part.cast(_COUNT) * F.lit(100).cast("decimal(3,0)"), whole.cast(_COUNT))
    value = F.round(ratio, scale).cast("double")
    if empty is None:
        return value
    return F.when(whole == 0, F.lit(empty)).otherwise(value)


def round_half_up(col: Column, scale: int) -> Column:
    """Round a double half-up through its shortest decimal text, as a person would read it."""
    return F.round(col.cast("string").cast("decimal(38,18)"), scale).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ts_utc(text: str) -> Column:
    """An instant literal from ISO text read as UTC, whatever the session time zone."""
    return F.lit(text.replace("T", " ").rstrip("Z") + "+00:00").cast("timestamp")


def ts_ntz(text: str) -> Column:
    """A wall-clock (timestamp_ntz) literal from ISO text."""
    return F.lit(text.replace("T", " ")).cast("timestamp_ntz")


def date_lit(text: str) -> Column:
    return F.lit(text).cast("date")
