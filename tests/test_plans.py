"""Plan checks: JVM-side expressions, pushed filters, no product joins."""

import contextlib
import io

import pytest

from tests.cases import CASES

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
SKIP = {"incremental_item_similarity", "graph_triangles", "flight_report", "friends_by_age_report", "similarity_report", "similarity_report_descending", "separation_path", "write_text_round_trip",
        "similar_items_with_saved_scores", "holdout_per_user", "kfold_split", "rating_split_sets",
        "bfs_seed_state", "bfs_iteration", "bfs_distances", "bfs_level_sizes", "degrees_of_separation",
        "linreg_coefficients"}


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(set(CASES) - SKIP))
def test_no_python_or_product_nodes(spark, sf001, name):
    plan = _plan(CASES[name][0](spark, sf001))
    assert not [b for b in BANNED if b in plan], plan


def test_flight_filters_reach_the_scan(spark, sf001):
    plan = _plan(CASES["top_delay_airports"][0](spark, sf001))
    assert "GreaterThanOrEqual(year,2000)" in plan and "GreaterThanOrEqual(dep_delay,15)" in plan
    assert "ReadSchema: struct<year:int,origin:string,dep_delay:int>" in plan


def test_top_k_does_not_sort_everything(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(CASES["top_routes"][0](spark, sf001))
