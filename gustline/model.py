"""Schemas and valid ranges, defined once for the whole package."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The five measured columns of a reading, in landed-file order.
READING_COLUMNS = ["timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output"]

READING_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("turbine_id", T.LongType(), True),
        T.StructField("wind_speed", T.DoubleType(), True),
        T.StructField("wind_direction", T.IntegerType(), True),
        T.StructField("power_output", T.DoubleType(), True),
    ]
)

# A reading as stored in the landing table: the measures plus its lineage.
LANDED_SCHEMA = T.StructType(
    READING_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)
LANDED_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]

# The dated extract: readings plus the date of their timestamp.
EXTRACT_SCHEMA = T.StructType(READING_SCHEMA.fields + [T.StructField("outputdate", T.DateType(), True)])
EXTRACT_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]

# The fact table: extract, imputation flag and cleaned measures.
FACT_SCHEMA = T.StructType(
    EXTRACT_SCHEMA.fields
    + [
        T.StructField("is_missing", T.BooleanType(), True),
        T.StructField("wind_speed_cleaned", T.DoubleType(), True),
        T.StructField("wind_direction_cleaned", T.IntegerType(), True),
        T.StructField("power_output_cleaned", T.DoubleType(), True),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# The key of a reading.  Nothing enforces it; comparisons on it are null-safe.
KEY_COLUMNS = ["timestamp", "turbine_id"]

MEASURES = ["wind_speed", "wind_direction", "power_output"]


@dataclass(frozen=True)
class Range:
    """Inclusive valid range of one measure."""

    lower: float
    upper: float


@dataclass(frozen=True)
class ValidRanges:
    """Valid ranges of the three measures."""

    wind_speed: Range = Range(9.0, 15.0)
    wind_direction: Range = Range(0.0, 359.0)
    power_output: Range = Range(1.5, 4.5)

    def of(self, measure: str) -> Range:
        return getattr(self, measure)

    def as_rows(self) -> list[tuple[str, float, float, str]]:
        units = {"wind_speed": "m/s", "wind_direction": "degree", "power_output": "MW"}
        return [(m, float(self.of(m).lower), float(self.of(m).upper), units[m]) for m in MEASURES]


# Default valid ranges: wind speed 9.0 to 15.0, direction 0 to 359, power 1.5 to 4.5 MW.
DEFAULT_RANGES = ValidRanges()

VALID_RANGES_SCHEMA = T.StructType(
    [
        T.StructField("measure", T.StringType(), True),
        T.StructField("lower", T.DoubleType(), True),
        T.StructField("upper", T.DoubleType(), True),
        T.StructField("unit", T.StringType(), True),
    ]
)

def ranges_from_frame(df: DataFrame, default: ValidRanges = DEFAULT_RANGES) -> ValidRanges:
    """Read a valid-ranges table (measure, lower, upper) into literals.

    Only the ranges of the known measures reach the driver.  Measures missing from the table keep their default range.
    """
    rows = df.select("measure", "lower", "upper").where(df["measure"].isin(*MEASURES)).distinct().collect()
    found = {r["measure"]: Range(float(r["lower"]), float(r["upper"])) for r in rows}
    if len(found) < len(rows):
        raise ValueError("the valid-ranges table gives a measure two different ranges")
    return ValidRanges(**{m: found.get(m, default.of(m)) for m in MEASURES})
