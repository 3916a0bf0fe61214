import datetime as dt
import math
import os

from pyspark.sql import functions as F
from gustline.sources import landed
from gustline.sources.tables import clustered, work_folder
from tests.helpers import ts


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_landed_lines_parse_by_position_with_strict_types(spark):
    # made-up landed file lines, dirty on purpose
    rows = [
        ("f.csv", 1, "2025-03-07 05:00:00,1,2,3,4"),
        ("f.csv", 2, '2025-03-07 05:00:00 , "160012",11.83,348,1.4408\r'),
        ("f.csv", 3, "2025-03-07T06:00:00.5,160012,abc,n/a,NaN"),
        ("f.csv", 4, "   "),
        ("f.csv", 5, "2025-03-07 07:00:00Z,12.5,inf,348.0,"),
        ("f.csv", 6, "07/03/2025 05:00,1"),
        ("f.csv", 7, "2025-03-07 08:00:00,7,1,2,3,extra"),
    ]
    out = landed.parse_lines(_lines(spark, rows)).collect()
    assert len(out) == 5
    a, b, c, d, e = out
    assert tuple(e) == (ts("2025-03-07 08:00:00"), 7, 1.0, 2, 3.0)
    assert tuple(a) == (ts("2025-03-07 05:00:00"), 160012, 11.83, 348, 1.4408)
    assert b["timestamp"] == ts("2025-03-07 06:00:00.5") and b["wind_speed"] is None and b["wind_direction"] is None
    assert math.isnan(b["power_output"])
    assert c["timestamp"] is None and c["turbine_id"] is None and c["wind_speed"] == float("inf")
    assert c["wind_direction"] is None and c["power_output"] is None
    assert tuple(d)[:2] == (None, 1) and d["wind_speed"] is None


def test_quarantine_reason_is_first_failing_check(spark):
    # made-up landed file lines, dirty on purpose
    rows = [
        ("f.csv", 1, "header"),
        ("f.csv", 2, "2025-03-07 05:00:00,1,,,"),
        ("f.csv", 3, "2025-03-07 05:00:00,1,2,3"),
        ("f.csv", 4, ",1,2,3,4"),
        ("f.csv", 5, "2025-03-07 05:00:00,x,2,3,4"),
        ("f.csv", 6, "2025-03-07 05:00:00,1,1,5,2,3"),
        ("f.csv", 7, "2025-03-07 05:00:00,1,2,3.5,4"),
        ("f.CSV", 2, "2025-03-07 05:00:00,1,2,3,4"),
    ]
    out = {r["line_no"]: (r["ok"], r["reason"]) for r in landed.quarantine_reasons(_lines(spark, rows)).collect()}
    assert out == {
        2: (True, None),
        3: (False, "field_count"),
        4: (False, "timestamp"),
        5: (False, "turbine_id"),
        6: (False, "field_count"),
        7: (False, "wind_direction"),
    }


def test_folder_scan_reads_only_csv_files_at_top_level(spark, tmp_folder):
    os.makedirs(os.path.join(tmp_folder, "landed", "sub"))
    files = {
        "landed/a.csv": "h\n2025-03-01 00:00:00,1,10,100,2\n\n2025-03-01 01:00:00,1,10,100,2",
        "landed/b.CSV": "h\n2025-03-01 00:00:00,2,10,100,2",
        "landed/c.csv.tmp": "h\n2025-03-01 00:00:00,3,10,100,2",
        "landed/sub/d.csv": "h\n2025-03-01 00:00:00,4,10,100,2",
        "landed/e.csv": "﻿2025-03-01 00:00:00,5,10,100,2\n2025-03-01 00:00:00,5,10,100,2",
    }
    for name, text in files.items():
        with open(os.path.join(tmp_folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    out = landed.read_landed_folder(spark, os.path.join(tmp_folder, "landed"), tmp_folder, with_file_name=True).collect()
    assert sorted((r["file_name"], r["turbine_id"]) for r in out) == [("landed/a.csv", 1), ("landed/a.csv", 1), ("landed/e.csv", 5)]


def test_repartitioned_write_gives_exactly_the_files_asked_for(spark, tmp_folder):
    import glob

    from gustline.sources.tables import overwrite_repartitioned

    for rows, files in ((16, 16), (20, 16), (3, 8)):
        path = f"{tmp_folder}/r{rows}"
        overwrite_repartitioned(spark.range(0, rows, 1, 4), path, files)
        assert len(glob.glob(f"{path}/part-*")) == min(rows, files)
        assert spark.read.parquet(path).count() == rows


def test_repartitioned_write_keeps_neighbouring_rows_in_one_file(spark, tmp_folder):
    from gustline.sources.tables import overwrite_repartitioned

    overwrite_repartitioned(spark.range(0, 103, 1, 3), f"{tmp_folder}/even", 4)
    files = spark.read.parquet(f"{tmp_folder}/even").groupBy("_metadata.file_name").agg(F.min("id"), F.max("id"), F.count("id"))
    assert sorted(tuple(r)[1:] for r in files.collect()) == [(0, 24, 25), (25, 50, 26), (51, 76, 26), (77, 102, 26)]


def test_landed_file_keeps_its_name(spark, tmp_folder):
    from gustline.sources.landed import read_landed_lines

    for name in ("a b.csv", "c+d%20.csv"):
        with open(f"{tmp_folder}/{name}", "w") as f:
            f.write("x")
    names = {r["file_name"] for r in read_landed_lines(spark, tmp_folder, tmp_folder).collect()}
    assert names == {"a b.csv", "c+d%20.csv"}


def test_clustering_computes_each_row_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).selectExpr("id % 3 AS day", "id AS turbine_id").mapInArrow(count, "day long, turbine_id long")
    path = work_folder(spark, "clustered")
    clustered(rows, ["day"]).write.partitionBy("day").parquet(path)
    assert spark.read.parquet(path).count() == 1000
    assert computed.value == 1000
