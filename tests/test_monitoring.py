"""Monitoring jobs and exact changelogs on small made-up rows with hand-worked results."""

import pytest

from keyedflow.operators.changelog import average_changelog
from keyedflow.plans import monitoring
from keyedflow.sinks.upserts import append_counts

DAY = 1_741_046_400  # 2025-03-04T00:00:00Z


@pytest.fixture
def reading_folder(make_readings, tmp_path):
    def write(rows):
        make_readings(rows).write.parquet(str(tmp_path / "readings.parquet"))
        return str(tmp_path)

    return write


def test_average_changelog_keeps_tiny_and_infinite_values(make_readings):
    def changes(*temps):
        rows = make_readings([(i, "a", i, t) for i, t in enumerate(temps)])
        return [(r.seq, r.is_add, r.avg_temp) for r in average_changelog(rows).orderBy("seq", "is_add").collect()]

    assert changes(1e-7, 3e-7) == [(0, True, 1e-7), (1, False, 1e-7), (1, True, pytest.approx(2e-7, abs=1e-12))]
    assert changes(20.1, 20.1, 20.1) == [(0, True, 20.1)]
    inf = float("inf")
    assert changes(1.0, inf, 2.0) == [(0, True, 1.0), (1, False, 1.0), (1, True, inf)]


def test_episode_ends_at_the_limit_and_spans_silence(spark, reading_folder):
    folder = reading_folder([(5, "a", 10, 31.0), (1, "a", 9_000, 35.0), (2, "a", 9_001, 30.0), (3, "a", 9_002, 40.0), (4, "a", 9_001, None), (6, None, 1, 50.0)])
    got = monitoring.overheating_episodes(spark, folder).orderBy("start_s").collect()
    assert [tuple(r) for r in got] == [("a", 5, 10, 9_000, 2, 35.0, 9_001), ("a", 3, 9_002, 9_002, 1, 40.0, None)]


def test_uptime_has_silent_days(spark, reading_folder):
    folder = reading_folder([(1, "a", DAY + 30, 1.0), (2, "a", DAY + 59, None), (3, "a", DAY + 3_600, 1.0), (4, "b", DAY - 1, 1.0)])
    got = {tuple(r) for r in monitoring.sensor_uptime_daily(spark, folder).collect()}
    assert got == {
        ("a", "2025-03-04", 2, 82_800), ("a", "2025-03-03", 0, 86_400),
        ("b", "2025-03-03", 1, 86_399), ("b", "2025-03-04", 0, 86_400),
    }


def test_spikes_differ_from_the_exact_median(spark, reading_folder):
    folder = reading_folder([(1, "a", 0, 10.0), (2, "a", 1, 20.0), (3, "a", 2, 5.0), (4, "a", 3, 31.0), (5, "a", 3_600, 99.0)])
    assert [tuple(r) for r in monitoring.faulty_spike_readings(spark, folder).collect()] == [(4, "a", 3, 31.0, 15.0)]


def test_repeated_counts_change_nothing(spark, tmp_path):
    path, ddl = str(tmp_path / "history"), "k string, n long"
    rows = lambda *r: spark.createDataFrame(list(r), ddl)
    append_counts(rows(("a", 1), ("b", 2)), path, ["k"])
    again = append_counts(rows(("a", 1), ("b", 5)), path, ["k"])
    assert {tuple(r) for r in again.collect()} == {("a", 1), ("b", 5)}
    stored = spark.read.parquet(path).count()
    append_counts(rows(("a", 1), ("b", 5)), path, ["k"])
    assert spark.read.parquet(path).count() == stored
