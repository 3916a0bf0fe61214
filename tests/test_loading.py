import datetime as dt

from pyspark.sql import functions as F

from gustline.jobs.loading import load_fact_insert_only
from gustline.operators.cleaning import to_fact
from gustline.plans import stores
from gustline.plans.stores import FactTable
from tests.helpers import readings


def _fact(spark, rows):
    return to_fact(readings(spark, rows), is_missing=False)


def test_insert_only_keeps_first_value_and_duplicates_in_batch(spark, tmp_folder):
    fact = FactTable(spark, f"{tmp_folder}/wtdata")
    fact.ensure()
    first = _fact(spark, [("2025-03-01 00:00:00", 1, 10.0, 100, 2.0, "a", "2025-03-02 00:00:00")])
    fact.append_absent(first)
    batch = _fact(
        spark,
        [
            ("2025-03-01 00:00:00", 1, 10.0, 100, 3.0, "b", "2025-03-03 00:00:00"),
            ("2025-03-01 01:00:00", 1, 10.0, 100, 2.5, "b", "2025-03-03 00:00:00"),
            ("2025-03-01 01:00:00", 1, 10.0, 100, 2.5, "b", "2025-03-03 00:00:00"),
        ],
    )
    fact.append_absent(batch)
    rows = fact.read().orderBy("timestamp").collect()
    assert [r["power_output"] for r in rows] == [2.0, 2.5, 2.5]
    fact.append_absent(batch)
    assert fact.read().count() == 3


def test_insert_only_load_keeps_rows_without_a_landing_time(spark, tmp_folder, small_folder):
    landed = ["2025-03-02 00:00:00", "2025-04-02 00:00:00", None]
    rows = [(f"2025-03-01 0{i}:00:00", 1, 10.0, 100, 2.0, "a", at) for i, at in enumerate(landed)]
    readings(spark, rows).write.parquet(f"{tmp_folder}/readings.parquet")
    spark.read.parquet(f"{small_folder}/valid_ranges.parquet").write.parquet(f"{tmp_folder}/valid_ranges.parquet")
    assert sorted(r["timestamp"].hour for r in load_fact_insert_only(spark, tmp_folder).collect()) == [0, 1, 2]


def test_null_keys_match_null_safely(spark, tmp_folder):
    fact = FactTable(spark, f"{tmp_folder}/wtdata")
    fact.ensure()
    batch = _fact(spark, [("2025-03-01 00:00:00", None, 10.0, 100, 2.0, "a", "2025-03-02 00:00:00")])
    fact.append_absent(batch)
    fact.append_absent(batch)
    assert fact.read().count() == 1


def test_materialised_side_is_planned_by_its_written_size(spark):
    from gustline.operators.joins import materialised

    side = materialised(spark.range(10).groupBy("id").count())
    joined = spark.range(100).join(side, "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()
    assert joined.count() == 10


def test_only_a_batch_that_meets_stored_dates_is_joined_with_their_keys(spark, tmp_folder, monkeypatch):
    fact, written = FactTable(spark, f"{tmp_folder}/wtdata"), []
    monkeypatch.setattr(stores, "clustered", lambda df, by: written.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    fact.ensure()
    rows = [(f"2025-03-0{d} 00:00:00", turbine, 10.0, 100, 2.0, "a", "2025-03-09 00:00:00") for d in (1, 2, 3) for turbine in (1, None)]
    for batch in (rows[:2], rows[2:4], rows[2:], rows[:1]):
        fact.append_absent(_fact(spark, batch))
    assert ["Join" in plan for plan in written] == [False, False, True, True]
    assert fact.read().count() == len(rows)


def test_archiving_with_nothing_or_everything_old(spark, tmp_folder):
    from gustline.plans.archive import archive_before, tiered

    rows = spark.createDataFrame([(1, dt.date(2025, 3, 1)), (2, dt.date(2025, 3, 2))], "n int, outputdate date")
    rows.write.partitionBy("outputdate").parquet(f"{tmp_folder}/live")
    for cutoff, tier in ((dt.date(2025, 1, 1), "live"), (dt.date(2026, 1, 1), "archive"), (dt.date(2026, 1, 1), "archive")):
        archive_before(spark, f"{tmp_folder}/live", f"{tmp_folder}/archive", cutoff)
        found = tiered(spark, f"{tmp_folder}/live", f"{tmp_folder}/archive", ["n"]).collect()
        assert sorted((r["n"], r["tier"]) for r in found) == [(1, tier), (2, tier)]


def test_archive_moves_old_rows_once_and_keeps_undated_rows_live(spark, tmp_folder):
    from gustline.model import LANDED_COLUMNS
    from gustline.plans.archive import archive_before, tiered
    from gustline.sources.tables import overwrite_partitioned

    rows = readings(
        spark,
        [
            ("2025-03-01 00:00:00", 1, 10.0, 100, 2.0, "a", "2025-03-02 00:00:00"),
            ("2025-03-01 00:00:00", 1, 10.0, 100, 2.0, "a", "2025-03-02 00:00:00"),
            ("2025-04-02 00:00:00", 1, 10.0, 100, 2.0, "b", "2025-04-03 00:00:00"),
            (None, 2, 10.0, 100, 2.0, "c", "2025-03-02 00:00:00"),
        ],
    ).withColumn("outputdate", F.to_date("timestamp"))
    live, archive = f"{tmp_folder}/live", f"{tmp_folder}/archive"
    overwrite_partitioned(rows, live, ["outputdate"])
    archive_before(spark, live, archive, dt.date(2025, 4, 1))
    archive_before(spark, live, archive, dt.date(2025, 4, 1))
    got = sorted((r["tier"], r["file_name"]) for r in tiered(spark, live, archive, LANDED_COLUMNS).collect())
    assert got == [("archive", "a"), ("archive", "a"), ("live", "b"), ("live", "c")]
