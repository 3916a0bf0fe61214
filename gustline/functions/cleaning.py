"""Clamping and date expressions.

Spark orders NaN above every number, +Infinity included, so a plain
"below lower -> lower, above upper -> upper" rule sends NaN and +Infinity to
the upper bound and -Infinity to the lower one, while NULL stays NULL.
``least(greatest(c, lo), hi)`` is not used on purpose: it turns NULL into a
bound.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.model import DEFAULT_RANGES, ValidRanges


def clamp(col: Column | str, lower: float, upper: float, integral: bool = False) -> Column:
    """Clamp a numeric column into ``[lower, upper]``, keeping NULL.

    With ``integral`` the result stays an integer column: the bounds become the
    nearest integers inside the range.
    """
    c = F.col(col) if isinstance(col, str) else col
    if integral:
        lo, hi = F.lit(int(math.ceil(lower))), F.lit(int(math.floor(upper)))
        return F.when(c < F.lit(float(lower)), lo).when(c > F.lit(float(upper)), hi).otherwise(c)
    lo, hi = F.lit(float(lower)), F.lit(float(upper))
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c.cast("double"))


def cleaned_columns(ranges: ValidRanges = DEFAULT_RANGES) -> dict[str, Column]:
    """The three cleaned measures, named as in the fact table."""
    return {
        "wind_speed_cleaned": clamp("wind_speed", ranges.wind_speed.lower, ranges.wind_speed.upper),
        "wind_direction_cleaned": clamp(
            "wind_direction", ranges.wind_direction.lower, ranges.wind_direction.upper, integral=True
        ),
        "power_output_cleaned": clamp("power_output", ranges.power_output.lower, ranges.power_output.upper),
    }


def cleaned_power(ranges: ValidRanges = DEFAULT_RANGES) -> Column:
    return clamp("power_output", ranges.power_output.lower, ranges.power_output.upper)


def reading_date(col: str = "timestamp") -> Column:
    """Calendar date of a wall-clock timestamp; NULL for a NULL timestamp."""
    return F.to_date(F.col(col))


def out_of_range(col: Column | str, lower: float, upper: float) -> Column:
    """True for values below or above the bounds, NaN and infinities included; NULL is not out of range."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce((c < F.lit(float(lower))) | (c > F.lit(float(upper))), F.lit(False))


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a fraction, exact to the microsecond.

    Works on wall-clock (``timestamp_ntz``) values: their difference is a
    day-time interval, whose cast to decimal gives exact seconds whatever the
    session time zone.
    """
    return seconds_between(later, earlier) / F.lit(3600.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, exact to the microsecond."""
    return (later - earlier).cast("decimal(20,6)").cast("double")
