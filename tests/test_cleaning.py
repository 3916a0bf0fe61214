import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.functions.cleaning import clamp, cleaned_columns
from gustline.model import DEFAULT_RANGES


def _clamp_values(spark, values, lo, hi, integral=False):
    t = "int" if integral else "double"
    df = spark.createDataFrame([(v,) for v in values], f"x {t}")
    return [r[0] for r in df.select(clamp("x", lo, hi, integral).alias("y")).collect()]


def test_power_bounds_are_inclusive(spark):
    assert _clamp_values(spark, [1.4, 1.5, 3.0, 4.5, 4.6], 1.5, 4.5) == [1.5, 1.5, 3.0, 4.5, 4.5]


def test_null_stays_null_nan_goes_high_infinities_to_bounds(spark):
    got = _clamp_values(spark, [None, float("nan"), float("-inf"), float("inf")], 1.5, 4.5)
    assert got == [None, 4.5, 1.5, 4.5]


def test_direction_is_clamped_not_wrapped_and_stays_integer(spark):
    df = spark.createDataFrame([(-1,), (360,), (400,), (-7,), (180,), (None,)], "wind_direction int")
    out = df.select(cleaned_columns()["wind_direction_cleaned"].alias("d"))
    assert out.schema["d"].dataType.simpleString() == "int"
    assert [r[0] for r in out.collect()] == [0, 359, 359, 0, 180, None]


def test_rows_beyond_every_bound(spark):
    # one row above and one below every bound
    df = spark.createDataFrame(
        [(17.8, 400, 6.8), (6.6, -7, 1.0)], "wind_speed double, wind_direction int, power_output double"
    )
    got = df.select(*[c.alias(n) for n, c in cleaned_columns(DEFAULT_RANGES).items()]).collect()
    assert [tuple(r) for r in got] == [(15.0, 359, 4.5), (9.0, 0, 1.5)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)), min_size=1, max_size=30))
def test_clamping_twice_changes_nothing_and_lands_in_range(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    once = df.select(clamp("x", 1.5, 4.5).alias("x"))
    twice = once.select(clamp("x", 1.5, 4.5).alias("x"))
    a = [r[0] for r in once.collect()]
    b = [r[0] for r in twice.collect()]
    assert a == b
    for v, c in zip(values, a):
        if v is None:
            assert c is None
        else:
            assert 1.5 <= c <= 4.5 and not math.isnan(c)
    assert df.select(F.count("x")).first()[0] == once.select(F.count("x")).first()[0]
