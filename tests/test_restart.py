"""Jobs that start again after a stop, and input that once made them slow or wrong.

All rows are made up for the tests."""

import re
import time

from pyspark.sql import functions as F

from skein.functions.logs import log_fields
from skein.operators import ml
from skein.plans.graph import run_bfs_iterations, run_bfs_seed


def test_iteration_job_goes_on_after_a_stop(spark, scratch):
    lines = spark.createDataFrame([(i, f"{i} {i + 1} {i + 1}") for i in range(1, 9)], "line_id long, value string")
    for folder in ("whole", "stopped"):
        run_bfs_seed(spark, lines, f"{scratch}/{folder}", source=1)
    whole = run_bfs_iterations(spark, lines, f"{scratch}/whole", runs=3)
    run_bfs_iterations(spark, lines, f"{scratch}/stopped", runs=1)
    for _ in range(2):  # a finished job has nothing left to do
        again = run_bfs_iterations(spark, lines, f"{scratch}/stopped", runs=3)
        assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert again.where("distance IS NOT NULL").count() == 4


def test_request_fields_on_odd_lines(spark):
    plain = re.compile(r"\"(\S+)\s(\S+)\s*(\S*)\"", re.ASCII)
    lines = ['"GET /a HTTP/1.1" 200', '"GET /a" 200', '"GET /a  " 1', '"-" 408', '"a b c d"', '"a "b" c"', 'x "y z"w" "q r s"', '" "', '"a b""c d e"']
    rows = spark.createDataFrame([(line,) for line in lines], "value string").select("value", *log_fields("value")).collect()
    for r in rows:
        found = plain.search(r.value)
        assert (r.method, r.endpoint, r.protocol) == (found.groups() if found else ("", "", "")), r.value


def test_a_long_request_without_a_closing_quote_is_quick(spark):
    began = time.time()
    line = spark.range(1).select(F.concat(F.lit('"GET /'), F.repeat(F.lit("a"), 100_000)).alias("value"))
    assert line.select(*log_fields("value")).first().method == ""
    assert time.time() - began < 20


def test_a_tiny_slope_is_not_rounded_away(spark):
    points = spark.range(100).select((F.col("id") * 1e12).alias("feature"), (F.col("id") * 10.0).alias("label"))
    slope, _ = ml.linreg_coefficients(ml.linreg_train(ml.assemble_features(points)))
    assert 5e-12 < slope < 1e-11
