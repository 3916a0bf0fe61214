"""Every version of each reading, with the period in which it was current."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.time import ntz
from gustline.model import KEY_COLUMNS, MEASURES


def version_history(readings: DataFrame) -> DataFrame:
    """Versions of each dated reading of a known turbine: version from 1, measures, valid_from and valid_to.

    Deliveries of a key are compared in the order in which they landed; one with the same measures as the one
    before adds no version.  Of several that landed at once, the one counts that ``latest_delivery``
    prefers.  They are reduced to it where they lie, before a key's deliveries come together.  The current version has no valid_to.
    """
    keyed = readings.where(F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull())
    preferred = F.max(F.struct("file_name", "power_output", "wind_speed", "wind_direction")).alias("_best")
    deliveries = keyed.groupBy(*KEY_COLUMNS, "landed_at").agg(preferred).select(*KEY_COLUMNS, "landed_at", *[F.col(f"_best.{m}").alias(m) for m in MEASURES])
    in_order = Window.partitionBy(*KEY_COLUMNS).orderBy("landed_at")
    changed = reduce(or_, [~F.col(m).eqNullSafe(F.lag(m).over(in_order)) for m in MEASURES])
    versions = deliveries.withColumns({"_place": F.row_number().over(in_order), "_changed": changed}).where((F.col("_place") == 1) | F.col("_changed"))
    return versions.select(
        *KEY_COLUMNS,
        F.row_number().over(in_order).alias("version"),
        *MEASURES,
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
    )


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The readings as they were known at a moment: of each key the version current then, if any."""
    at = ntz(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*KEY_COLUMNS, *MEASURES)
