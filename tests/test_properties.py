"""Property-based tests: gap-fill row counts and idempotent insert-only loading."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.model import READING_SCHEMA
from gustline.operators import cleaning

BASE = dt.datetime(2025, 3, 10)


def _rows(spark, spec):
    out = [(BASE + dt.timedelta(days=d, minutes=m), t, 10.0, 100, 2.0) for d, m, t in spec]
    return spark.createDataFrame(out, READING_SCHEMA)


@settings(max_examples=12, deadline=None)
@given(
    template=st.lists(st.tuples(st.integers(0, 1439), st.sampled_from([1, 2, None])), min_size=0, max_size=6),
    start=st.integers(1, 6),
)
def test_gap_fill_emits_template_rows_times_gap(spark, template, start):
    t = _rows(spark, [(0, m, k) for m, k in template])
    n = _rows(spark, [(start, 30, 1), (start + 2, 0, 2)])
    out = cleaning.fill_missing_days(t, n).collect()
    gap = start - 1 if template else 0
    assert len(out) == len(template) * gap
    assert all(r["is_missing"] for r in out)
    assert {r["outputdate"] for r in out} <= {(BASE + dt.timedelta(days=k)).date() for k in range(1, start)}
