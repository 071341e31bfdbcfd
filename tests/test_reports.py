"""Forecasts, rating checks, recommendations and daily traffic on small made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from skein.operators import chapters, ratings, similarity, traffic
from skein.operators.best_sums import best_sums
from skein.plans import flights, ratings as rating_jobs

FLIGHTS = "carrier string, flight_num int, origin string, dest string, year int, month int, dep_delay int, arr_delay int, distance int"


def ridge(train, rows):
    """Forecasts from the normal equations of the same sum of squares."""
    values = sorted({(i, r[i]) for r in train for i in (0, 2, 3, 5)})

    def features(r):
        return [1.0, r[6], r[8] / 1000, *[float(r[i] == v) for i, v in values]]

    x, y = np.array([features(r) for r in train]), np.array([r[7] for r in train])
    penalty = np.eye(x.shape[1])
    penalty[0, 0] = 0
    return np.array([features(r) for r in rows]) @ np.linalg.solve(x.T @ x + penalty, x.T @ y)


@pytest.mark.parametrize("carriers", ["xy", "x"])
def test_delay_forecast_is_the_least_squares_solution(spark, scratch, carriers):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        delay = rng.randrange(-10, 90)
        year = rng.choice([2005, 2006, 2007])
        origin = rng.choice("ABCD" if year < 2007 else "ABCDE")  # E has no past
        rows.append((rng.choice(carriers), i, origin, rng.choice("ABC"), year, rng.randrange(1, 13), delay, delay + rng.randrange(-9, 30), rng.randrange(50, 3000)))
    gaps = [("x", 900, "A", "B", 2007, 1, None, 4, 10), ("x", 901, "A", "B", 2005, 1, 400, None, 10)]
    found = flights.run_delay_forecast(spark, spark.createDataFrame(rows + gaps, FLIGHTS), scratch + "/out").collect()
    later = [r for r in rows if r[4] == 2007]
    expected = ridge([r for r in rows if r[4] < 2007], later)
    assert {r.flight_num: r.predicted for r in found} == {r[1]: pytest.approx(p, abs=1e-7) for r, p in zip(later, expected)}
    errors = spark.read.parquet(scratch + "/out/errors").first()
    assert errors.flights == len(later) and errors.model_rmse < errors.baseline_rmse
    assert len(PipelineModel.load(scratch + "/out/model").stages) == 5


def test_delay_forecast_from_flights_that_differ_in_nothing_else(spark, scratch):
    rows = [("x", i, "A", "B", 2006 + i // 4, 1, 5, i, 100) for i in range(5)]
    found = flights.run_delay_forecast(spark, spark.createDataFrame(rows, FLIGHTS), scratch + "/out").collect()
    assert [(r.flight_num, r.predicted) for r in found] == [(4, pytest.approx(1.5))]


@pytest.mark.parametrize("year", [2000, 2010])
def test_delay_forecast_without_past_or_later_flights(spark, scratch, year):
    rows = [("x", i, "A", "B", year, 1, i, i, 100) for i in range(5)]
    assert flights.run_delay_forecast(spark, spark.createDataFrame(rows, FLIGHTS), scratch + "/out").count() == 0


def test_rating_outcomes_and_saved_tables(spark, scratch):
    nan = float("nan")
    rows = [
        (1, 1, 3.0, 5, "replaced"), (1, 1, 2.0, 6, "replaced"), (1, 1, 4.0, 6, "current"), (1, 1, 4.0, 6, "repeated"), (1, 1, 9.0, 7, "out_of_range"),
        (1, 2, None, 1, "no_rating"), (1, 2, nan, 1, "out_of_range"), (1, 9, 0.0, 1, "out_of_range"), (1, 9, 5.0, 1, "unknown_item"),
        (None, 1, 1.0, None, "replaced"), (None, 1, 1.0, 0, "current"), (2, None, 1.0, 0, "unknown_item"), (3, 2, 5.0, None, "current"), (3, 2, 5.0, None, "repeated"),
    ]
    random.Random(1).shuffle(rows)
    schema = "user_id long, item_id long, rating double, ts long"
    titles = spark.createDataFrame([(1,), (2,), (2,), (None,)], "item_id long")
    found = rating_jobs.run_rating_checks(spark, spark.createDataFrame([r[:4] for r in rows], schema), titles, scratch + "/out")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))
    current = spark.read.parquet(scratch + "/out/current")
    assert {r.outcome for r in ratings.check_ratings(current, titles).collect()} == {"current"} and current.count() == 3
    assert spark.read.parquet(scratch + "/out/quarantine").count() == 6
    assert {r.outcome: r["count"] for r in spark.read.parquet(scratch + "/out/outcomes").collect()}["replaced"] == 3


def test_recommendations_with_popular_items_split(spark):
    rng = random.Random(8)
    rows = [(u, i, float(rng.choice([3, 4, 4, 5])), 0) for u in range(60) for i in range(12) if rng.random() < (0.9 if i < 2 else 0.5)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    titles = spark.createDataFrame([(i, f"t{i}") for i in range(11)], "item_id long, title string")
    whole, split = (sorted(map(tuple, similarity.recommend_similar(table, titles, 0.9, 5, k=3, max_group_rows=n).collect())) for n in (1 << 20, 4))
    assert whole == split and whole
    rated = {r[:2] for r in rows}
    assert not rated & {(r[0], r[2]) for r in whole} and max(r[1] for r in whole) == 3


def test_daily_traffic_of_odd_lines(spark):
    def line(host, day, request, rest, file="f"):
        return (file, f'{host} - - [{day}/Mar/2026:23:30:00 -0100] "{request}" {rest}')

    rows = [
        line("a", "01", "GET /b HTTP/1.1", '200 10 "-" "agent 5"'), line("a", "01", "GET /a HTTP/1.1", "503 7"), line("b", "01", "-", "400 -"),
        line("b", "01", "GET /a HTTP/1.1", "200 7", "f.1"), line("b", "03", "-", "500 1", "g.1"), line("c", "32", "GET / HTTP/1.1", "200 1"), ("f", "junk"), ("f", None),
    ]
    lines = spark.createDataFrame(rows, "file_name string, value string")
    found = traffic.daily_traffic(traffic.without_second_deliveries(lines)).orderBy("day").collect()
    assert [(str(r.day), *r[1:]) for r in found] == [("2026-03-02", 3, 2, 17, 1, "/a", 1), ("2026-03-04", 1, 1, 1, 1, None, 0)]


def test_chapters_go_by_line_order(spark):
    text = ["before", "CHAPTER I", "one  two", "CHAPTER XX \r", "CHAPTER  V", "CHAPTER IV.", "CHAPTER M", "two", None]
    rows = list(enumerate(text))
    random.Random(2).shuffle(rows)
    found = chapters.with_chapters(spark.createDataFrame(rows, "line_id long, value string")).orderBy("line_id").collect()
    assert [(r.line_id, r.chapter) for r in found] == [(0, 0), (2, 1), (4, 2), (5, 2), (7, 3), (8, 3)]


def test_best_sums_match_brute_force(spark):
    rng = random.Random(3)
    tastes = [(u, i, rng.random() < 0.6) for u in range(30) for i in range(40) if rng.random() < 0.3]
    near = [(i, j, rng.choice([0.96, 0.975, 0.9765625, 1.0])) for i in range(40) for j in range(45) if i != j and rng.random() < 0.3]
    sums = {}
    for user, item, liked in tastes:
        for i, j, score in near if liked else ():
            if i == item and (user, j) not in {t[:2] for t in tastes}:
                strength, support = sums.get((user, j), (0.0, 0))
                sums[user, j] = (strength + score, support + 1)
    want = []
    for user in range(30):
        own = sorted((-math.floor(s * 1e6 + 0.5) / 1e6, j, n) for (u, j), (s, n) in sums.items() if u == user)
        want += [(user, j, -s, n, rank) for rank, (s, j, n) in enumerate(own[:4], 1)]
    frames = spark.createDataFrame(tastes, "user_id long, item_id long, liked boolean"), spark.createDataFrame(near, "item_id long, similar_item_id long, score double")
    for rows in (1 << 20, 100):
        assert sorted(map(tuple, best_sums(*frames, k=4, max_rows=rows).collect())) == sorted(want)
