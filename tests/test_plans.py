"""Physical plans: pushed filters, pruned scans, broadcast dimensions, partial
aggregation, and no Python evaluation in relational jobs."""

import os

from quayside.plans import orders, posts, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import io
    from contextlib import redirect_stdout
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_stars_by_city_prunes_and_broadcasts(spark, sf_small):
    text = _formatted(reviews.stars_by_city(spark, sf_small))
    assert "ReadSchema: struct<business_id:string,stars:bigint,user_id:string>" in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "partial_sum" in text
    assert "Python" not in text


def test_date_filters_reach_the_scan(spark, sf_small):
    text = _formatted(reviews.training_ratings(spark, sf_small))
    assert "PushedFilters: [IsNotNull(useful), IsNotNull(date), GreaterThan(useful,3), GreaterThan(date,2007-01-01)]" in text


def test_month_filter_on_stored_posts_reaches_the_scan(spark, sf_small, tmp_path):
    from quayside.operators import posts as O
    stored = posts.post_dump_report(spark, sf_small, output=str(tmp_path / "dump"))
    text = _formatted(O.posts_in_month(stored, "2014-07"))
    assert "GreaterThanOrEqual(creationdate" in text and "LessThan(creationdate" in text


def test_latest_per_key_aggregates_partially(spark, sf_small):
    text = _formatted(posts.stored_posts(spark, sf_small))
    assert "partial_max" in text
    assert "Window" not in text


def test_order_fold_stays_in_the_jvm(spark, sf_small):
    text = _formatted(orders.order_decisions(spark, sf_small))
    assert "Python" not in text and "ArrowEval" not in text


def test_top_k_is_a_distributed_limit(spark, sf_small):
    text = _formatted(posts.search_titles(spark, sf_small, keyword="how"))
    assert "TakeOrderedAndProject" in text


def test_no_test_folder_names_in_library():
    root = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "quayside")
    for folder, _dirs, files in os.walk(root):
        for name in files:
            if name.endswith(".py"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    assert "testdata" not in fh.read(), name
