"""Jobs that look back or around in time, and results that are kept up to date load by load.

All log lines and ratings are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skein.operators import flights, ratings, similarity
from skein.sources.versions import committed_versions
from skein.streaming import sessions

START = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def line(host, minute, late=0, text=None):
    """A log line of a time in minutes from the start, arriving ``late`` minutes after it."""
    at = START + dt.timedelta(minutes=minute)
    value = text or f'{host} - - [{at.strftime("%d/%b/%Y:%H:%M:%S +0000")}] "GET / HTTP/1.1" 200 1'
    return (0, "f", at + dt.timedelta(minutes=late), value)


def expected_sessions(rows):
    hosts = {}
    for host, minute in rows:
        hosts.setdefault(host, []).append(minute)
    found = []
    for host, minutes in hosts.items():
        for minute in sorted(minutes):
            if found and found[-1][0] == host and minute - found[-1][2] <= 30:
                found[-1][2:] = minute, found[-1][3] + 1
            else:
                found.append([host, minute, minute, 1])
    return sorted(map(tuple, found))


def as_minutes(df):
    at = lambda c: ((F.unix_seconds(c) - int(START.timestamp())) / 60).alias(c)
    return sorted(tuple(r) for r in df.select("host", at("session_start"), at("session_end"), "requests").collect())


def test_sessions_of_a_table(spark):
    times = [("a", m) for m in (0, 30, 60.5, 90.5, 121, 121)] + [("b", 0), ("b", 31)]
    lines = [line(h, m) for h, m in times] + [line("late", 0, 24 * 60 + 1), line("early", 0, -1), line("a", 0, text="junk"), line("a", 0, text=" ")]
    table = spark.createDataFrame(lines, sessions.LANDING_SCHEMA)
    assert as_minutes(sessions.request_sessions(table)) == expected_sessions(times)


def test_sessions_of_a_stream_equal_those_of_the_table(spark, scratch):
    """Late lines extend and join visits of earlier batches; visits close once nothing can reach them."""
    rng = random.Random(4)
    rows = [(rng.choice("aabc"), rng.randrange(4 * 24 * 60), rng.choice([0, 0, 0, 25, 600, 1440, 1500])) for _ in range(700)]
    rows.sort(key=lambda r: r[1] + r[2])
    table = spark.createDataFrame([line(*r) for r in rows], sessions.LANDING_SCHEMA)
    for i in range(0, len(rows), 250):
        part = [line(*r) for r in rows[i : i + 250]]
        spark.createDataFrame(part, sessions.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        sessions.stream_sessions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    found = as_minutes(sessions.read_sessions(spark, f"{scratch}/out"))
    assert found == as_minutes(sessions.request_sessions(table)) == expected_sessions([r[:2] for r in rows if r[2] <= 1440])
    assert sessions.read_set_aside(spark, f"{scratch}/out").count() == sum(r[2] > 1440 for r in rows)
    last = list(committed_versions(spark, f"{scratch}/out").values())[-1]
    assert 0 < spark.read.parquet(f"{last}/open").count() < len(found) / 2


def test_a_batch_of_sessions_that_runs_again_counts_once(spark, scratch):
    """The stream's own progress is lost after the result was committed."""
    spark.createDataFrame([line("a", 0), line("a", 5)], sessions.LANDING_SCHEMA).write.parquet(f"{scratch}/in")
    for attempt in range(2):
        sessions.stream_sessions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress{attempt}").awaitTermination()
    assert as_minutes(sessions.read_sessions(spark, f"{scratch}/out")) == [("a", 0, 5, 2)]


@pytest.mark.parametrize("max_rows", [1 << 20, 3])
def test_similarity_load_by_load_equals_that_of_the_whole(spark, scratch, max_rows):
    rng = random.Random(6)
    rows = [(rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(9), rng.choice([None, 0.0, 1.0, 4.0, 5.0]), i) for i in range(140)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    for load in (table.limit(0), table.where("ts < 90"), table.where("ts BETWEEN 90 AND 91"), table.where("ts > 91"), table.limit(0)):
        similarity.extend_similarity(load, f"{scratch}/state", max_rows)
        last = similarity.saved_similarity(spark, f"{scratch}/state")
        if last.where("n_added > 0").count():
            changed = last.agg(F.sum("n_added"), F.sum("n")).first()
    found = {(r.item_a, r.item_b): (pytest.approx(r.score), r.n) for r in last.collect()}
    assert found == {(r.item_a, r.item_b): (r.score, r.n) for r in similarity.item_similarity(table).collect()}
    assert 0 < changed[0] < changed[1] and last.where("n_added > 0").count() == 0


def test_pairs_of_a_first_load_are_saved_where_they_are_made(spark, scratch, monkeypatch):
    table = spark.createDataFrame([(u, i, 3.0, 0) for u in range(9) for i in range(60)], "user_id long, item_id long, rating double, ts long")
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 100)
    similarity.extend_similarity(table, f"{scratch}/state")
    saved = spark.read.parquet(f"{committed_versions(spark, f'{scratch}/state')[0]}/pairs")
    # 160 tasks make the pairs of 59 items; a shuffle of the pairs would leave no more files than it has partitions.
    assert saved.count() == 60 * 59 // 2 and len(saved.inputFiles()) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_history_of_an_item_that_spans_several_tasks(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([1, 1, 1, 1, 2, 3]), rng.choice([None, 1.0, 2.0, 5.0]), rng.randrange(300)) for i in range(900)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = ratings.ratings_with_history(spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = []
    for user, item, rating, ts in rows:
        past = [r for _, i, r, t in rows if i == item and t < ts and r is not None]
        expected.append((user, item, rating, ts, len(past), pytest.approx(sum(past) / len(past)) if past else None))
    assert sorted(map(tuple, found), key=lambda r: r[0]) == expected


def test_cancellations_around_midnight_and_new_year(spark):
    schema = "year int, month int, day_of_month int, crs_dep_time int, cancelled int, origin string, carrier string, flight_num int, dest string, dep_delay int"
    times = [(1999, 12, 31, 2330, 1), (1999, 12, 31, 2400, 1), (2000, 1, 1, 100, 0), (2000, 1, 1, 101, 0), (1999, 12, 31, 2230, 0), (1999, 12, 31, 2229, 0)]
    times += [(2000, 2, 30, 100, 0), (2000, 1, 1, 2401, 0), (2000, 1, 1, 60, 0), (2000, 1, 1, 0, 0), (2000, 1, 1, 0, 0)]
    rows = [(*t, "A", "c", i, "d", None) for i, t in enumerate(times)] + [(2000, 1, 1, 0, 0, "B", "c", 99, "d", 1)]
    found = flights.flights_near_cancellations(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.flight_num, r.cancellations, r.nearest_minutes) for r in found) == [(2, 1, 60), (4, 1, 60), (9, 2, 0), (10, 2, 0)]
