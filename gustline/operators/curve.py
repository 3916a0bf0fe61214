"""A power curve learned from history, and readings that produce far below it.

The model is an empirical conditional median: clean readings are binned by
wind speed (0.5 m/s) and direction sector (30 degrees), and each cell keeps
the median power and a robust spread (1.4826 times the median absolute
deviation).  Each cell's estimate is drawn towards that of its speed bin, and a
bin's towards the whole fleet's, by a weight that fades as its readings grow.
Medians come from ``percentile_approx``, a mergeable sketch, so a cell
holding a third of all rows is still summarised task by task; the model has
one row per cell and speed bin, a size fixed by the binning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.cleaning import reading_date
from gustline.model import DEFAULT_RANGES, ValidRanges
from gustline.operators.joins import materialised
from gustline.operators.medians import exact_medians

SPEED_BIN = 0.5
SECTOR_DEGREES = 30
MAX_SPEED = 30.0
PRIOR_READINGS = 20  # how many readings the wider estimate counts as
ROBUST_SCALE = 1.4826


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < F.lit(float("inf")))


def clean_history(readings: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Readings fit to learn from: dated, finite, physically plausible speed and power, valid direction."""
    d = ranges.wind_direction
    p = ranges.power_output
    return readings.where(
        F.col("timestamp").isNotNull()
        & F.col("turbine_id").isNotNull()
        & _finite("wind_speed")
        & _finite("power_output")
        & F.col("wind_direction").between(F.lit(d.lower), F.lit(d.upper))
        & (F.col("wind_speed") >= 0)
        & (F.col("wind_speed") < F.lit(MAX_SPEED))
        & (F.col("power_output") >= 0)
        & (F.col("power_output") <= F.lit(p.upper * 2))
    )


def _cells(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "speed_bin": F.floor(F.col("wind_speed") / F.lit(SPEED_BIN)).cast("int"),
            "sector": F.floor(F.col("wind_direction") / F.lit(SECTOR_DEGREES)).cast("int"),
        }
    )


def _robust(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    med = materialised(
        df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{prefix}_n"), F.percentile_approx("power_output", 0.5, 10_000).alias(f"{prefix}_median")
        )
    )
    dev = df.join(med, keys).withColumn("_ad", F.abs(F.col("power_output") - F.col(f"{prefix}_median")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_ad", 0.5, 10_000).alias("_mad"))
    return med.join(mad, keys).withColumn(f"{prefix}_spread", F.col("_mad") * F.lit(ROBUST_SCALE)).drop("_mad")


def _blend(n: str, own: str, wider: str) -> Column:
    return (F.col(n) * F.col(own) + F.lit(PRIOR_READINGS) * F.col(wider)) / (F.col(n) + F.lit(PRIOR_READINGS))


def fit_power_curve(history: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """The learned curve: expected power, spread and readings behind them (support).

    One row per (speed_bin, sector), one per speed_bin with a null sector, and
    one for the fleet with both null, for readings that the history has no cell for.
    """
    rows = _cells(clean_history(history, ranges)).select(F.lit(0).alias("fleet"), "speed_bin", "sector", "power_output")
    fleet = _robust(rows, ["fleet"], "fleet")
    speed = materialised(
        _robust(rows, ["fleet", "speed_bin"], "bin").join(fleet, "fleet").select(
            "speed_bin",
            _blend("bin_n", "bin_median", "fleet_median").alias("bin_median"),
            _blend("bin_n", "bin_spread", "fleet_spread").alias("bin_spread"),
            "bin_n",
        )
    )
    none = F.lit(None).cast("int")
    cells = _robust(rows, ["speed_bin", "sector"], "cell").join(speed, "speed_bin").select(
        "speed_bin",
        "sector",
        _blend("cell_n", "cell_median", "bin_median").alias("expected_power"),
        _blend("cell_n", "cell_spread", "bin_spread").alias("spread"),
        F.col("cell_n").alias("support"),
    )
    bins = speed.select("speed_bin", none.alias("sector"), "bin_median", "bin_spread", "bin_n")
    whole = fleet.select(none.alias("speed_bin"), none.alias("sector"), "fleet_median", "fleet_spread", "fleet_n")
    return materialised(cells.union(bins).union(whole))


def score(readings: DataFrame, curve: DataFrame) -> DataFrame:
    """Readings with finite speed and power and a direction, with expected power, residual and support.

    A reading outside the curve's cells is held against its speed bin, and without that against the fleet.
    """
    rows = _cells(
        readings.where(_finite("wind_speed") & _finite("power_output") & F.col("wind_direction").isNotNull())
    )
    estimate = F.struct("expected_power", "spread", "support")
    cells = curve.where("sector is not null").select("speed_bin", "sector", estimate.alias("_cell"))
    bins = curve.where("sector is null and speed_bin is not null").select("speed_bin", estimate.alias("_bin"))
    fleet = curve.where("speed_bin is null").first()
    names = ["expected_power", "spread", "support"]
    whole = F.struct(*[F.lit(fleet[c] if fleet else None).cast(curve.schema[c].dataType).alias(c) for c in names])
    found = rows.join(cells, ["speed_bin", "sector"], "left").join(bins, "speed_bin", "left")
    estimated = found.withColumn("_estimate", F.coalesce("_cell", "_bin", whole)).drop("_cell", "_bin")
    residual = F.col("power_output") - F.col("expected_power")
    return (
        estimated.withColumns({c: F.col(f"_estimate.{c}") for c in names})
        .drop("_estimate")
        .withColumns({"residual": residual, "residual_score": F.when(F.col("spread") > 0, residual / F.col("spread"))})
    )


def underperforming(readings: DataFrame, curve: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings producing more than ``threshold`` robust spreads below the learned curve, with its support there."""
    scored = score(readings, curve)
    return scored.where(F.col("residual_score") < F.lit(-threshold)).select(
        "turbine_id",
        "timestamp",
        "wind_speed",
        "wind_direction",
        "power_output",
        "expected_power",
        "residual",
        "residual_score",
        "support",
    )


def weekly_drift(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per turbine and week (its Monday) the median difference from the fleet's power at the same wind speed.

    The fleet's power is the exact median of each speed bin over all readings from ``start`` to ``end``.
    Raw values are used, as clamped ones would flatten the curve.
    """
    fit = _finite("wind_speed") & _finite("power_output") & (F.col("wind_speed") >= 0) & (F.col("wind_speed") < F.lit(MAX_SPEED))
    rows = readings.where(F.col("turbine_id").isNotNull() & reading_date().between(F.lit(start), F.lit(end)) & fit)
    week = F.to_date(F.date_trunc("week", reading_date())).alias("week_start")
    binned = rows.select("turbine_id", week, F.floor(F.col("wind_speed") / F.lit(SPEED_BIN)).alias("speed_bin"), "power_output")
    expected = materialised(exact_medians(binned, ["speed_bin"], "power_output").select("speed_bin", F.col("median").alias("expected_power")))
    residuals = binned.join(expected, "speed_bin").withColumn("residual", F.col("power_output") - F.col("expected_power"))
    drift = exact_medians(residuals, ["turbine_id", "week_start"], "residual")
    return drift.select("turbine_id", "week_start", F.col("n").alias("readings"), F.round("median", 6).alias("median_residual"))
