"""Every job against its reference SQL in DuckDB, on two scales and the odd tables."""

import pytest

from tests.cases import CASES, ORDERED
from tests.oracle import duck, duck_rows, same_bag, spark_rows


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    ok, msg = same_bag(spark_rows(job(spark, sf001)), duck_rows(duck(sf001), sql))
    assert ok, msg


ODD_SUBSET = [
    "daily_traffic_report",
    "clean_ratings",
    "item_based_recommendations",
    "chapter_keywords",
    "incremental_item_similarity",
    "flights_near_cancellations",
    "rating_against_history",
    "top_delay_airports",
    "flight_report",
    "vertex_degree",
    "most_connected_vertex_by_name",
    "degrees_of_separation",
    "holdout_per_user",
    "rating_split_sets",
    "parse_access_log",
    "avg_friends_by_age",
    "count_by_age",
    "min_temperature_substring",
    "customer_spend",
    "rating_histogram",
    "most_popular_title",
    "ratings_by_user",
    "item_similarity",
    "similar_items_all",
    "similarity_report_descending",
    "pair_similarity_metrics",
    "separation_path",
    "write_text_round_trip",
    "word_count_lower",
    "tokenize_words",
]


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_odd_tables_match_reference_sql(spark, data_root, name):
    tables = f"{data_root}/odd"
    job, sql = CASES[name]
    ok, msg = same_bag(spark_rows(job(spark, tables)), duck_rows(duck(tables), sql))
    assert ok, msg


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rows_come_in_promised_order(spark, sf001, name):
    job, _ = CASES[name]
    rows = job(spark, sf001).collect()
    key = ORDERED[name]
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
