"""The stream of landed files on many small made-up files."""

from pathlib import Path

from gustline.streaming.landed import LandedFiles


def test_many_small_files_make_few_micro_batches_and_few_output_files(spark, tmp_folder):
    incoming, state = Path(tmp_folder) / "in", Path(tmp_folder) / "state"
    incoming.mkdir()
    for start in (0, 60):
        for i in range(start, start + 60):
            (incoming / f"{i:03d}.csv").write_text(f"header\n2025-03-0{i % 2 + 1} 00:00:00,{i},10,5,2.0")
        job = LandedFiles(spark, str(incoming), str(state))
        job.run()
    assert sorted(r["turbine_id"] for r in job.result().collect()) == list(range(120))
    assert sorted(p.name for p in (state / "checkpoint" / "commits").iterdir() if p.name.isdigit()) == ["0", "1"]
    assert len(list((state / "extract").rglob("part-*.parquet"))) == 4


def test_a_micro_batch_takes_files_by_their_bytes(spark, tmp_folder):
    incoming, state = Path(tmp_folder) / "in", Path(tmp_folder) / "state"
    incoming.mkdir()
    for i in range(4):
        (incoming / f"{i}.csv").write_text(f"header\n2025-03-01 00:00:00,{i},10,5,2.0")
    job = LandedFiles(spark, str(incoming), str(state), bytes_per_batch=1)
    job.run()
    assert sorted(r["turbine_id"] for r in job.result().collect()) == [0, 1, 2, 3]
    assert len([p for p in (state / "checkpoint" / "commits").iterdir() if p.name.isdigit()]) == 4
