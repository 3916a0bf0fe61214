"""Landed files: reading in splits, and loading each file once."""

from pathlib import Path

import pytest
from gustline.sources import landed


@pytest.fixture()
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_of_a_file_in_many_splits_keep_their_numbers(spark, tmp_folder, small_splits):
    files = {
        "long.csv": "header\n" + "".join(f"2025-03-01 00:00:{i % 60:02},{i},1,2,3.5\n" for i in range(900)),
        "odd.csv": "h\n\n x \r\n" + "y" * 3000 + "\nlast, no break",
        "empty.csv": "",
        "one.csv": "only a header",
        "skipped.CSV": "a\nb",
    }
    for name, text in files.items():
        Path(tmp_folder, name).write_bytes(text.encode())
    lines = landed.read_landed_lines(spark, tmp_folder, tmp_folder)
    want = {(n, i, line) for n, text in files.items() if n.endswith(".csv") for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text}
    found = [tuple(r) for r in lines.collect()]
    assert len(found) == len(want) and set(found) == want
    splits = spark.read.text(f"{tmp_folder}/long.csv").rdd.getNumPartitions()
    assert splits > 10
    readings = landed.read_landed_folder(spark, f"{tmp_folder}/long.csv")
    assert sorted(r["turbine_id"] for r in readings.collect()) == list(range(900))


def test_many_files_are_looked_up_in_few_tasks(spark, tmp_path):
    paths = [tmp_path / f"f{i}.csv" for i in range(60)]
    for path in paths:
        path.write_text("header\n2025-03-01 00:00:00,1,2,3,4\n")
    spark.sparkContext.setJobGroup("lookup", "reading many files")
    try:
        assert landed.read_landed_folder(spark, [str(p) for p in paths]).count() == 60
        status = spark.sparkContext.statusTracker()
        stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("lookup") for s in status.getJobInfo(j).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism
