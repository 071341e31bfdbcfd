"""Properties checked against brute-force Python on generated inputs."""

import collections
import itertools
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skein.operators import graph, similarity, splits, words

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Letters with and without accents, Greek capitals, digits, superscript two,
# apostrophes, punctuation and several kinds of white space.
ALPHABET = list("abcXYZéÉßΣΟΔσ0129²_'’-.,!\"") + [" ", "\t", "\r", " ", "\u001f", " ", "́"]
lines_strategy = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=8)


def _counts(df):
    return {r.word: r["count"] for r in df.collect()}


@SETTINGS
@given(lines_strategy)
def test_raw_and_lower_counts_match_python_split(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    raw = collections.Counter(t for v in lines for t in v.split())
    lower = collections.Counter(t.lower() for v in lines for t in v.split())
    assert _counts(words.word_count(df, "raw")) == dict(raw)
    assert _counts(words.word_count(df, "lower")) == dict(lower)


@SETTINGS
@given(lines_strategy)
def test_word_and_apostrophe_counts_match_python_regex(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    word = collections.Counter(t for v in lines for t in re.findall(r"\w+", v.lower()))
    apos = collections.Counter(t.lower() for v in lines for t in re.findall(r"[\w']+", v))
    assert _counts(words.word_count(df, "word")) == dict(word)
    assert _counts(words.word_count(df, "apostrophe")) == dict(apos)


ratings_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 6), st.sampled_from([None, 0.0, 1.0, 3.0, 5.0])), max_size=40
)


@SETTINGS
@given(ratings_strategy, st.sampled_from([2, 3, 1000]))
def test_pairs_match_brute_force(spark, rows, chunk_rows):
    df = spark.createDataFrame([(u, i, r, n) for n, (u, i, r) in enumerate(rows)], "user_id long, item_id long, rating double, ts long")
    want = []
    kept = [(u, i, r) for u, i, r in rows if r is not None]
    for (u1, i1, r1), (u2, i2, r2) in itertools.combinations(kept, 2):
        if u1 == u2 and i1 != i2:
            want.append((u1, i1, i2, r1, r2) if i1 < i2 else (u1, i2, i1, r2, r1))
    got = [tuple(r) for r in similarity.co_rated_pairs(df, chunk_rows).collect()]
    assert sorted(got) == sorted(want)


def test_similarity_is_partition_independent(spark, sf001):
    r = spark.read.parquet(f"{sf001}/ratings.parquet")
    a = {(x.item_a, x.item_b): (x.score, x.n) for x in similarity.item_similarity(r).collect()}
    b = {(x.item_a, x.item_b): (x.score, x.n) for x in similarity.item_similarity(r.repartition(13, "item_id")).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k][0] - b[k][0]) < 1e-12 and a[k][1] == b[k][1] for k in a)
    assert all(-1e-12 <= s <= 1 + 1e-12 for s, _ in a.values())


def test_split_sets_are_complete_and_disjoint(spark, sf001):
    r = spark.read.parquet(f"{sf001}/ratings.parquet")
    n = r.count()
    sets = splits.rating_split_sets(r, max_test=1000)
    per_set = {(x.split_set, x.role): x["count"] for x in sets.groupBy("split_set", "role").count().collect()}
    for s in ["ua", "ub", "u1", "u2", "u3", "u4", "u5"]:
        assert per_set.get((s, "test"), 0) + per_set.get((s, "base"), 0) == n
    assert per_set[("ua", "test")] == 1000
    assert sum(per_set[(f"u{i}", "test")] for i in range(1, 6)) == n


def test_bfs_distances_respect_edges(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/graph_lines.parquet")
    edges = graph.edges_from_lines(lines)
    dist = graph.bfs_distances(graph.vertices_from_lines(lines), edges, 1, f"{scratch}/bfs", 10)
    d = {r.id: r.distance for r in dist.collect()}
    for e in edges.distinct().collect():
        if d.get(e.src) is not None and d[e.src] < 10:
            assert d[e.dst] is not None and d[e.dst] <= d[e.src] + 1
    assert d[1] == 0


def test_tokens_positions_are_dense(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/book_lines.parquet")
    toks = words.tokenize_all_modes(lines)
    bad = (
        toks.groupBy("line_id", "mode")
        .agg(F.count("*").alias("n"), F.max("position").alias("m"), F.min("position").alias("lo"))
        .where((F.col("n") != F.col("m")) | (F.col("lo") != 1))
    )
    assert bad.count() == 0


def test_top_partners_same_when_every_item_is_hot(spark, sf001):
    r = spark.read.parquet(f"{sf001}/ratings.parquet")
    plain = sorted(tuple(x) for x in similarity.similar_items_all(r, 0.9, 2).collect())
    split = sorted(tuple(x) for x in similarity.similar_items_all(r, 0.9, 2, chunk_rows=8, max_group_rows=3).collect())
    assert plain == split and len(plain) > 100


@pytest.mark.parametrize("cap", [1, 7, 60, 61])
def test_capped_holdout_takes_the_first_candidates(spark, cap):
    """Many rows share a time, some are equal, and a rating may be missing."""
    rng = random.Random(cap)
    rows = [(rng.randrange(8), rng.randrange(4), rng.choice([None, 1.0, 2.0]), rng.choice([5, 5, 10**12, -3, rng.randrange(50)])) for _ in range(200)]
    key = lambda r: (r[3], r[0], r[1], r[2] is not None, r[2] or 0)
    candidates = [r for user in range(8) for r in sorted([r for r in rows if r[0] == user], key=key)[:10]]
    found = splits.holdout_per_user(spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long"), max_test=cap).collect()
    assert len(found) == len(rows)
    assert sorted((tuple(r)[:4] for r in found if r.split == "test"), key=key) == sorted(candidates, key=key)[:cap]


def test_repeated_edges_are_stored_once(spark, scratch):
    edges = spark.range(100_000).selectExpr("1L AS src", "2L AS dst")
    with graph.prepare_edges(edges, scratch, hot_source_edges=1000) as stored:
        assert stored.table.count() == 1
    assert tuple(graph.degrees_of_separation(edges, 1, 2, f"{scratch}/search").first()) == (1, 2, 1, 100_000)
