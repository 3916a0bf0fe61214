"""Several sources in one fact table, on small made-up readings."""

from gustline.jobs.sites import SiteFacts
from gustline.plans.stores import ANOMALIES, STATS
from tests.helpers import raw


def test_first_source_of_a_key_wins_and_a_rerun_changes_nothing(spark, tmp_folder):
    hour, other = "2025-03-01 00:00:00", "2025-03-01 01:00:00"
    sources = {
        "plant": raw(spark, [(hour, 1, 10.0, 90, 2.0), (hour, 1, 10.0, 90, 2.0), (None, 1, 10.0, 90, 2.0)]),
        "files": raw(spark, [(hour, 1, 10.0, 90, 3.0), (hour, None, 10.0, 90, 9.0), (other, 2, 10.0, 90, None)]),
        "feed": raw(spark, [(hour, None, 10.0, 90, 4.0), (other, 1, 10.0, 90, 4.0)]),
        "empty": raw(spark, []),
    }
    facts = SiteFacts(spark, tmp_folder)
    for _ in range(2):
        facts.load(sources)
        rows = facts.read().select("source", "turbine_id", "power_output_cleaned").collect()
        assert sorted(map(tuple, rows), key=str) == sorted(
            [("plant", 1, 2.0), ("plant", 1, 2.0), ("files", None, 4.5), ("files", 2, None), ("feed", 1, 4.0)], key=str
        )
    facts.publish()
    means = {r["turbine_id"]: r["avg_power"] for r in facts.versions.read(STATS).collect()}
    assert means == {1: 8 / 3, 2: None, None: 4.5}
    assert facts.versions.read(ANOMALIES).count() == 3
