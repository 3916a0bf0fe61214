"""The quality check of landed files, on small made-up readings."""

from gustline.jobs.gate import load_good_files
from gustline.plans.stores import FactTable, Publication
from tests.helpers import canon, readings


def test_bad_files_stay_out_whole_and_keep_their_rows(spark, tmp_folder):
    landed = "2025-03-02 00:10:00"
    good = [(f"2025-03-01 {h % 24:02d}:00:00", 1, 10.0, 90, 2.0, "good", landed) for h in range(49)]
    edge = good + [("2025-03-01 05:00:00", 1, None, 90, float("nan"), "good", landed)]  # one bad row of 50, with two faults
    bad = [("2025-03-01 00:00:00", 2, float("inf"), 90, 2.0, "bad", landed), ("2099-12-31 00:00:00", 2, 10.0, 90, 2.0, "bad", landed)]
    unnamed = [("2025-03-01 00:00:00", 3, 99.0, 90, -1.0, None, landed)]
    df = readings(spark, edge + bad + unnamed)
    files = load_good_files(df, tmp_folder)
    assert canon(files.collect()) == canon([("good", 50, 1, True, 50), ("bad", 2, 2, False, 0), (None, 1, 0, True, 1)])
    assert FactTable(spark, f"{tmp_folder}/wtdata").read().count() == 51
    assert canon(spark.read.parquet(f"{tmp_folder}/quarantine").collect()) == canon(df.where("file_name = 'bad'").collect())
    assert {r["turbine_id"] for r in Publication(spark, tmp_folder).stats().collect()} == {1, 3}
    assert load_good_files(df.where("file_name = 'bad'"), f"{tmp_folder}/none").count() == 1
