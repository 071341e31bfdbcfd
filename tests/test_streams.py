"""Streams equal the batch parse, also across a stop and restart."""

import pyspark.sql.functions as F

from skein.functions.logs import parse_access_log
from skein.streaming.logs import read_parsed_log, read_status_counts, stream_access_log, stream_status_counts

# Made-up log lines for the test: a size '-', a +0100 offset, a dot-less host, junk.
LINES = [
    '10.0.0.1 - - [01/Mar/2026:10:00:00 -0800] "GET /a HTTP/1.1" 200 512',
    'localhost - - [01/Mar/2026:10:00:01 +0100] "POST /b HTTP/1.0" 302 -',
    'h1.example.net - - [01/Mar/2026:10:00:02 +0000] "-" 408 0',
    '::1 - - [01/Mar/2026:10:00:03 -0800] "GET /c" 404 77 "-" "agent/1.0"',
    "junk \x01 line",
    "",
]


def _batch(spark, lines, start):
    rows = [(start + i, "web001/access-2026030110.log", None, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "log_id long, file_name string, received_at timestamp, value string")


def test_parse_access_log_fields(spark):
    got = {r.log_id: r for r in parse_access_log(_batch(spark, LINES, 1)).collect()}
    assert got[1].status == 200 and got[1].content_size == 512 and got[1].protocol == "HTTP/1.1"
    assert got[2].host == "localhost" and got[2].content_size is None and got[2].timestamp.endswith("+0100")
    assert got[3].method == "" and got[3].status == 408
    assert got[4].protocol == "" and got[4].endpoint == "/c" and got[4].content_size is None
    assert got[5].status is None and got[5].host == "junk"
    assert got[6].host == "" and got[6].status is None


def test_stream_appends_each_line_once_across_restart(spark, scratch):
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _batch(spark, LINES, 1).write.mode("append").parquet(landing)
    stream_access_log(spark, landing, out, ckpt).awaitTermination()
    _batch(spark, LINES, 101).write.mode("append").parquet(landing)
    stream_access_log(spark, landing, out, ckpt).awaitTermination()
    # A restart with nothing new changes nothing.
    stream_access_log(spark, landing, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_parsed_log(spark, out).collect())
    want = sorted(tuple(r) for r in parse_access_log(spark.read.parquet(landing)).collect())
    assert got == want and len(got) == 2 * len(LINES)


def test_status_counts_continue_after_restart(spark, scratch):
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _batch(spark, LINES, 1).write.mode("append").parquet(landing)
    stream_status_counts(spark, landing, out, ckpt).awaitTermination()
    first = {r.status: r["count"] for r in read_status_counts(spark, out).collect()}
    # The same content again under new files counts again.
    _batch(spark, LINES, 101).write.mode("append").parquet(landing)
    stream_status_counts(spark, landing, out, ckpt).awaitTermination()
    second = {r.status: r["count"] for r in read_status_counts(spark, out).collect()}
    assert first == {200: 1, 302: 1, 408: 1, 404: 1, None: 2}
    assert second == {k: 2 * v for k, v in first.items()}
    assert sum(second.values()) == 2 * len(LINES)


def test_status_is_leftmost_three_digit_token(spark):
    df = _batch(spark, ['h - - [x] "GET /q?a=1 200 x" 404 5'], 1)
    assert parse_access_log(df).select(F.col("status")).first().status == 200


def test_text_landing_and_memory_sink(spark, scratch):
    import os

    landing = f"{scratch}/text"
    os.makedirs(landing)
    with open(f"{landing}/access-1.log", "w") as f:
        f.write("\n".join(LINES[:4]) + "\n")
    q = stream_status_counts(spark, landing, None, f"{scratch}/ckpt", fmt="text", sink="memory", query_name="status_counts_test")
    q.awaitTermination()
    got = {r.status: r["count"] for r in spark.table("status_counts_test").collect()}
    assert got == {200: 1, 302: 1, 408: 1, 404: 1}
    out = f"{scratch}/parsed"
    stream_access_log(spark, landing, out, f"{scratch}/ckpt2", fmt="text").awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 4 and all(r.file_name.endswith("access-1.log") for r in rows)
