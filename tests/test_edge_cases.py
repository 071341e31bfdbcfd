"""Small hand-made inputs with answers worked out by hand."""

import decimal
import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.operators import flights, graph, people, ratings, similarity, spend, splits, weather, words
from skein.operators.lookup import attach_names
from skein.plans import similarity as similarity_jobs
from skein.sources.sinks import write_keyed_json
from skein.sources.text import parse_adjacency


def test_filter_range_is_inclusive(spark):
    df = spark.createDataFrame([(1, 12), (2, 13), (3, 19), (4, 20), (5, None)], "id long, age int")
    assert sorted(r.age for r in people.filter_range(df, "age", 13, 19).collect()) == [13, 19]


def test_avg_friends_is_unrounded_and_ignores_nulls(spark):
    df = spark.createDataFrame([(30, 1), (30, 2), (31, None), (None, 4)], "age int, num_friends int")
    got = {r.age: r.avg_friends for r in people.avg_friends_by_age(df).collect()}
    assert got == {30: 1.5, 31: None, None: 4.0}


def test_min_temperature_equality_and_substring(spark):
    rows = [("S1", "TMIN", -100), ("S1", "TMIN", 50), ("S1", "TMIN_EST", -200), ("S1", "TMAX", -300)]
    df = spark.createDataFrame(rows, "station_id string, element string, value int")
    assert weather.min_temperature(df, "TMIN", "equals").first().min_temp_f == 14.0
    assert weather.min_temperature(df, "TMIN", "contains").first().min_temp_f == -4.0


def test_customers_by_spend_sorts_numerically(spark):
    df = spark.createDataFrame([(1, 9.5), (2, 100.0), (3, 20.0), (3, None), (4, None)], "customer_id long, amount double")
    got = [(r.customer_id, r.total) for r in spend.customers_by_spend(df).collect()]
    d = decimal.Decimal
    assert got == [(4, None), (1, d("9.50")), (3, d("20.00")), (2, d("100.00"))]


def test_customer_spend_is_exact(spark):
    # 0.1 + 0.2 is not 0.3 in binary floating point; cents are.
    df = spark.createDataFrame([(1, 0.1), (1, 0.2), (1, -0.05)], "customer_id long, amount double")
    assert spend.customer_spend(df).first().total == decimal.Decimal("0.25")


def test_four_tokenizer_rules(spark):
    df = spark.createDataFrame([("Don't stop, Café café",)], "value string")

    def toks(mode):
        return [r.token for r in words.tokenize(df, mode).orderBy("position").collect()]

    assert toks("raw") == ["Don't", "stop,", "Café", "café"]
    assert toks("lower") == ["don't", "stop,", "café", "café"]
    assert toks("word") == ["don", "t", "stop", "café", "café"]
    assert toks("apostrophe") == ["don't", "stop", "café", "café"]


def test_raw_tokens_split_on_unicode_white_space(spark):
    # No-break space, information separator and ideographic space all separate tokens.
    df = spark.createDataFrame([("a b\x1fc　d\te\r",), ("",), ("   ",)], "value string")
    got = sorted((r.word, r["count"]) for r in words.word_count(df, "raw").collect())
    assert got == [("a", 1), ("b", 1), ("c", 1), ("d", 1), ("e", 1)]


def test_lower_case_uses_final_sigma(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",)], "value string")
    word = words.word_count(df, "lower").first().word
    assert word == "ΟΔΟΣ".lower() and word.endswith("\u03c2")


def test_ascii_clean_does_not_regroup(spark):
    counts = spark.createDataFrame([("café", 2), ("caf", 1), ("é", 5)], "word string, count long")
    got = sorted((r.word, r["count"]) for r in words.ascii_clean(counts).collect())
    assert got == [("caf", 1), ("caf", 2)]


def test_missing_dimension_key_keeps_row(spark):
    df = spark.createDataFrame([(1,), (2,)], "item_id long")
    names = spark.createDataFrame([(1, "One")], "item_id long, title string")
    got = sorted((r.item_id, r.title) for r in attach_names(df, names, "item_id", "title").collect())
    assert got == [(1, "One"), (2, None)]


def _tie_ratings(spark):
    rows = [(u, 9, 3.0, 0) for u in range(3)] + [(u, 10, 4.0, 0) for u in range(3)] + [(7, 11, 5.0, 0)]
    r = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    t = spark.createDataFrame([(9, "Zed"), (10, "Abe"), (11, "Mid")], "item_id long, title string")
    return r, t


def test_top_items_ties_by_id_ascending(spark):
    r, t = _tie_ratings(spark)
    got = [(x["rank"], x.item_id, x.title) for x in ratings.top_items(r, t, 2).collect()]
    assert got == [(1, 9, "Zed"), (2, 10, "Abe")]


def test_most_popular_item_tie_goes_to_greatest_id(spark):
    r, _ = _tie_ratings(spark)
    assert ratings.most_popular_item(r).first().item_id == 10


def test_most_popular_title_tie_goes_to_greatest_title(spark):
    r, t = _tie_ratings(spark)
    assert ratings.most_popular_title(r, t).first().title == "Zed"


def _sim(spark, rows):
    r = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    return {(x.item_a, x.item_b): (x.score, x.n) for x in similarity.item_similarity(r).collect()}


def test_cosine_over_co_raters_only(spark):
    got = _sim(spark, [(1, 1, 3.0), (1, 2, 4.0), (2, 1, 4.0), (2, 2, 3.0), (3, 1, 5.0)])
    score, n = got[(1, 2)]
    assert n == 2 and score == pytest.approx(24 / 25)


def test_zero_ratings_score_zero(spark):
    assert _sim(spark, [(1, 1, 0.0), (1, 2, 0.0)]) == {(1, 2): (0.0, 1)}


def test_repeated_rows_multiply_pairs_and_no_self_pairs(spark):
    got = _sim(spark, [(1, 1, 2.0), (1, 1, 2.0), (1, 2, 3.0)])
    assert set(got) == {(1, 2)} and got[(1, 2)][1] == 2


def test_threshold_is_strict(spark):
    sims = spark.createDataFrame([(1, 2, 0.97, 51), (1, 3, 0.98, 50), (1, 4, 0.98, 51)], "item_a long, item_b long, score double, n long")
    titles = spark.createDataFrame([(2, "b"), (3, "c"), (4, "d")], "item_id long, title string")
    got = similarity.top_similar_items(None, titles, 1, 0.97, 50, 10, sims=sims).collect()
    assert [r.item_id for r in got] == [4]


def test_flight_delay_thresholds(spark):
    rows = [(2000, 1, "A", "B", d, 0) for d in (9, 15, 60, 61, 100, None)]
    df = spark.createDataFrame(rows, "year int, quarter int, origin string, dest string, dep_delay int, cancelled int")
    assert flights.top_delay_airports(df).first().cnt == 4
    assert flights.top_long_delay_airports(df).first().total_delays == 2


def test_old_cancellation_counts_only_by_quarter(spark):
    df = spark.createDataFrame([(1999, 2, "A", "B", None, 1)], "year int, quarter int, origin string, dest string, dep_delay int, cancelled int")
    assert flights.top_cancellation_airports(df).count() == 0
    assert flights.cancellations_by_quarter(df).first().total_cancellations == 1


def test_vertex_degree_over_lines(spark):
    lines = spark.createDataFrame([("1 2 3 ",), ("1\t3",), ("4",), ("",)], "value string")
    got = {r.id: r.degree for r in graph.vertex_degree(parse_adjacency(lines)).collect()}
    assert got == {1: 3, 4: 0}


DIAMOND = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 1)]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


@pytest.mark.parametrize("target,expected", [(4, (2, 2)), (5, (3, 1)), (6, (None, 0)), (1, (0, 0))])
def test_degrees_of_separation_cases(spark, scratch, target, expected):
    got = graph.degrees_of_separation(_edges(spark, DIAMOND), 1, target, f"{scratch}/bfs").first()
    assert (got.distance, got.hits) == expected


def test_bfs_distances_with_cycle_and_isolated_vertex(spark, scratch):
    vertices = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    got = {r.id: r.distance for r in graph.bfs_distances(vertices, _edges(spark, DIAMOND), 1, f"{scratch}/bfs").collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 6: None}


def test_bfs_has_no_neighbour_cap(spark, scratch):
    edges = _edges(spark, [(0, i) for i in range(1, 601)])
    sizes = {r.distance: r.vertices for r in graph.bfs_level_sizes(edges, 0, f"{scratch}/bfs").collect()}
    assert sizes == {0: 1, 1: 600}


def test_bfs_iteration_resumes_from_committed_state(spark, scratch):
    vertices = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    edges = _edges(spark, DIAMOND)
    state_dir = f"{scratch}/state"
    graph.write_seed_state(vertices, 1, state_dir)
    graph.run_bfs_iteration(edges, state_dir)
    # A run cut short before its commit leaves an unread folder behind.
    graph.bfs_step(graph.read_state(spark, graph.latest_state(spark, state_dir)[1]), edges).write.parquet(
        f"{state_dir}/run=2/attempt=partial"
    )
    graph.run_bfs_iteration(edges, state_dir)
    run, path = graph.latest_state(spark, state_dir)
    got = {r.id: (r.distance, r.status) for r in graph.read_state(spark, path).collect()}
    assert run == 2
    assert got == {1: (0, "done"), 2: (1, "done"), 3: (1, "done"), 4: (2, "frontier"), 5: (None, "unseen"), 6: (None, "unseen")}


def test_holdout_positions_and_global_cap(spark):
    # Users in order a, a, b, a, b, b; start 2, stop 3, cap 3: rows 2, 4 and 5 are test.
    users = [1, 1, 2, 1, 2, 2]
    rows = [(u, 100 + i, 3.0, i) for i, u in enumerate(users, start=1)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    got = sorted(r.ts for r in splits.holdout_per_user(df, 2, 3, 3).where(F.col("split") == "test").collect())
    assert got == [2, 4, 5]


def test_holdout_hot_user_is_split_the_same(spark):
    rows = [(1, i, float(i % 5 + 1), 1000 - i) for i in range(200)] + [(2, i, 3.0, i) for i in range(30)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    plain = sorted(tuple(r) for r in splits.holdout_per_user(df, 1, 10, 15).collect())
    salted = sorted(tuple(r) for r in splits.holdout_per_user(df, 1, 10, 15, max_group_rows=16).collect())
    assert plain == salted
    assert sum(1 for r in plain if r[-1] == "test") == 15


def test_kfold_blocks(spark):
    df = spark.createDataFrame([(1, i, 1.0, i) for i in range(10)], "user_id long, item_id long, rating double, ts long")
    assert [r.fold for r in splits.kfold_split(df, 5).orderBy("ts").collect()] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_chunked_pairs_equal_whole_lists(spark):
    rows = [(1, i % 37, float(i % 5), i) for i in range(150)] + [(2, i, 2.0, i) for i in range(10)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    whole = sorted(tuple(r) for r in similarity.co_rated_pairs(df).collect())
    chunked = sorted(tuple(r) for r in similarity.co_rated_pairs(df, chunk_rows=16).collect())
    assert whole == chunked and len(whole) > 0


def test_repeated_rows_do_not_fill_a_chunk(spark):
    rows = [(1, 1, 4.0, 0)] * 1000 + [(1, i, float(i % 5), 0) for i in range(2, 60)] + [(1, 2, 5.0, 1)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    blocks = similarity.user_blocks(similarity.user_item_sums(df), chunk_rows=16)
    assert max(r.n for r in blocks.selectExpr("greatest(size(a), size(b)) AS n").collect()) <= 32
    rated = Counter(item for _, item, _, _ in rows)
    want = {(i, j): rated[i] * rated[j] for i in rated for j in rated if i < j}
    assert {(r.item_a, r.item_b): r.n for r in similarity.item_similarity(df, chunk_rows=16).collect()} == want
    assert similarity.co_rated_pairs(df, chunk_rows=16).count() == sum(want.values())


def test_saved_report_search(spark, scratch):
    # A made-up report: two items share the title, one line has too few co-raters.
    lines = [("A", "x", 0.97, 501), ("A", None, 0.96, 900), ("A", "y", 0.99, 500), ("A ", "z", 0.99, 900), (None, "w", 0.99, 900)]
    report = spark.createDataFrame(lines, "title string, similar_title string, score double, n long")
    write_keyed_json(report, "title", ["similar_title", "score", "n"], f"{scratch}/report")
    titles = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A ")], "item_id long, title string")
    found = similarity_jobs.search_saved_report(spark, f"{scratch}/report", titles, item_id=1, min_n=500)
    assert [tuple(r) for r in found.collect()] == [(0.96, None, 900), (0.97, "x", 501)]


def test_saved_scores_list_one_items_neighbours(spark, data_root, scratch):
    tables = f"{data_root}/sf0.1"
    ratings, titles = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("ratings", "titles"))
    found = similarity_jobs.run_similar_items_with_saved_scores(spark, ratings, titles, f"{scratch}/scores", 1239, 0.95).collect()
    saved = spark.read.schema("item_a long, item_b long, score double, n long").csv(f"{scratch}/scores")
    again = similarity.top_similar_items(ratings, titles, 1239, 0.95, 1000, sims=saved).collect()
    assert found and [(r.item_id, r.n) for r in found] == [(r.item_id, r.n) for r in again]


def test_saved_scores_are_compressed(spark, scratch):
    ratings = spark.createDataFrame([(u, i, float(i)) for u in range(3) for i in range(1, 5)], "user_id long, item_id long, rating double")
    titles = spark.createDataFrame([(1, "a")], "item_id long, title string")
    similarity_jobs.run_similar_items_with_saved_scores(spark, ratings, titles, f"{scratch}/scores")
    saved = spark.read.schema("item_a long, item_b long, score double, n long").csv(f"{scratch}/scores")
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, similarity.item_similarity(ratings).collect()))
    assert all(name.endswith(".gz") for name in saved.inputFiles())


def test_shortest_path_takes_the_smaller_id(spark, scratch):
    # 1 -> 9 -> 2 -> 7 and 1 -> 3 -> 8 -> 7 are as short; 1 -> 2 leads nowhere in time.
    pairs = [(1, 9), (9, 5), (5, 7), (1, 3), (3, 8), (8, 7), (3, 6), (1, 2), (1, 3), (7, 1)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    path = lambda a, b, depth: [r.id for r in graph.shortest_path(edges, a, b, f"{scratch}/{a}-{b}-{depth}", depth).orderBy("step").collect()]
    assert path(1, 7, 10) == [1, 3, 8, 7]
    assert path(1, 7, 2) == [] and path(2, 7, 10) == [] and path(4, 4, 10) == [4]


def test_neighbours_of_equal_all_pairs(spark):
    rows = [(u, i, float((u * i) % 5 + 1), 0) for u in range(20) for i in range(1, 8) if (u + i) % 3]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    sims = similarity.item_similarity(df).where((F.col("item_a") == 1) | (F.col("item_b") == 1))
    want = sorted((r.item_b if r.item_a == 1 else r.item_a, round(r.score, 12), r.n) for r in sims.collect())
    got = sorted((r.item_id, round(r.score, 12), r.n) for r in similarity.neighbours_of(df, 1, max_rows=3).collect())
    assert got == want


def test_report_direction(spark):
    rows = [(u, i, float(r), 0) for u, (i, r) in enumerate([(1, 5), (2, 5)] * 1)] + [
        (10 + u, i, float(v), 0) for u in range(4) for i, v in ((1, 1 + u), (2, 2 + u), (3, 5 - u))
    ]
    r = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    t = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "item_id long, title string")
    up = [x.score for x in similarity.similarity_report(r, t, 0.0, 0).collect() if x.title == "A"]
    down = [x.score for x in similarity.most_similar_first(similarity.similarity_report(r, t, 0.0, 0)).collect() if x.title == "A"]
    assert up == sorted(up) and down == sorted(down, reverse=True) and len(up) == 2


def test_empty_inputs_give_empty_results(spark, scratch):
    r = spark.createDataFrame([], "user_id long, item_id long, rating double, ts long")
    t = spark.createDataFrame([], "item_id long, title string")
    assert similarity.item_similarity(r).count() == 0
    assert similarity.similar_items_all(r).count() == 0
    assert ratings.top_items(r, t).count() == 0
    assert splits.kfold_split(r).count() == 0
    assert splits.holdout_per_user(r).count() == 0
    assert splits.rating_split_sets(r).count() == 0
    assert ratings.rating_histogram(r).count() == 0
    e = spark.createDataFrame([], "src long, dst long")
    got = graph.degrees_of_separation(e, 1, 2, f"{scratch}/bfs").first()
    assert (got.distance, got.hits) == (None, 0)


def test_hub_edges_split_across_buckets_give_same_distances(spark, scratch):
    # A hub with many out-edges next to ordinary vertices.
    pairs = [(1, i) for i in range(2, 200)] + [(i, i + 300) for i in range(2, 50)] + [(350, 1), (349, 7)]
    edges = _edges(spark, pairs)
    ids = spark.createDataFrame([(i,) for i in sorted({v for p in pairs for v in p})], "id long")
    plain = {r.id: r.distance for r in graph.bfs_distances(ids, edges, 1, f"{scratch}/a").collect()}
    split = {r.id: r.distance for r in graph.bfs_distances(ids, edges, 1, f"{scratch}/b", hot_source_edges=5).collect()}
    assert plain == split and plain[349] == 2 and plain[7] == 1


def test_saved_folds_are_complete_and_sorted(spark, sf001, scratch):
    from skein.plans.splits import run_kfold

    r = spark.read.parquet(f"{sf001}/ratings.parquet")
    out = f"{scratch}/folds"
    run_kfold(spark, r, out)
    schema = "user_id long, item_id long, rating double, ts long"
    n = r.count()
    for fold in ("u1", "u5"):
        test = spark.read.schema(schema).option("sep", "\t").csv(f"{out}/split_set={fold}/role=test")
        base = spark.read.schema(schema).option("sep", "\t").csv(f"{out}/split_set={fold}/role=base")
        assert test.count() + base.count() == n
        # Part files in name order hold the rows in sort order.
        keys = []
        for part in sorted(glob.glob(f"{out}/split_set={fold}/role=test/part-*")):
            with open(part) as f:
                keys += [tuple(int(v) for v in line.split("\t")[:2]) for line in f if line.strip()]
        assert len(keys) == test.count() and keys == sorted(keys)


def test_flight_report_saves_six_folders_and_refuses_to_overwrite(spark, sf001, scratch):
    import os

    from skein.plans.flights import REPORTS, run_flight_report

    out = f"{scratch}/report"
    rows = run_flight_report(spark, f"{sf001}/flights.parquet", out).collect()
    assert sorted(os.listdir(out)) == sorted(name for name, _, _ in REPORTS)
    assert {r.report for r in rows} == {name for name, _, _ in REPORTS}
    with pytest.raises(Exception):
        run_flight_report(spark, f"{sf001}/flights.parquet", out)


def test_unnamed_vertices_lose_the_by_name_rule(spark):
    from skein.sources.text import parse_vertex_names

    # Made-up name lines; vertex 9 has no closing quote, so no name.
    names = parse_vertex_names(spark.createDataFrame([('9 "BROKEN',), ('5 "ABE"',), ('6 "ZED "',)], "value string"))
    assert {r.id: r.name for r in names.collect()} == {9: None, 5: "ABE", 6: "ZED "}
    lines = spark.createDataFrame([("9 1 2 3",), ("5 1 2",), ("6 1 2",)], "value string")
    by_name = graph.most_connected_vertex(parse_adjacency(lines), names, tie="name").first()
    by_id = graph.most_connected_vertex(parse_adjacency(lines), names, tie="id").first()
    assert (by_name.id, by_name.name, by_name.degree) == (6, "ZED ", 2)
    assert (by_id.id, by_id.name, by_id.degree) == (9, None, 3)


@pytest.mark.parametrize("scores", [similarity.item_similarity, similarity.pair_metrics])
def test_pairs_are_summed_where_they_are_made(spark, monkeypatch, scores):
    rows = [(u, i, float(i % 5), 0) for u in range(20) for i in range(u % 3, 30)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 100)
    plan = scores(df)._jdf.queryExecution().executedPlan().toString()
    # From the top down: the only shuffles lie below the step that makes the pairs.
    assert "inline(arrays_zip" in plan[: plan.index("Exchange")]
    pairs = sum(n * (n - 1) // 2 for n in (30 - u % 3 for u in range(20)))
    assert f"hashpartitioning(x_item_id" in plan and f", {-(-pairs // 100)}), REPARTITION_BY_NUM" in plan


def test_lists_are_dealt_out_by_the_pairs_that_they_make(spark, monkeypatch):
    df = spark.createDataFrame([(u, i, float(i % 5), 0) for u in range(20) for i in range(30)], "user_id long, item_id long, rating double, ts long")
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 100)
    plan = similarity.item_similarity(df)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning(user_id" in line and "lo#" in line and "hi#" in line]
    assert dealt and all(", 87), REPARTITION_BY_NUM" in line for line in dealt)  # 20 * 435 pairs
