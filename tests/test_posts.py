import os

import pytest

from quayside.plans import posts as P
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (P.tagged_posts, P.TAGGED_POSTS_SQL),
    (P.titled_posts, P.TITLED_POSTS_SQL),
    (P.rejected_post_lines, P.REJECTED_POST_LINES_SQL),
    (P.posts_in_month, P.POSTS_IN_MONTH_SQL),
    (P.questions_with_tag, P.QUESTIONS_WITH_TAG_SQL),
    (P.tag_timeline, P.TAG_TIMELINE_SQL),
    (P.busiest_month, P.BUSIEST_MONTH_SQL),
    (P.quietest_month, P.QUIETEST_MONTH_SQL),
    (P.monthly_post_counts, P.MONTHLY_POST_COUNTS_SQL),
    (P.tag_month_counts, P.TAG_MONTH_COUNTS_SQL),
    (P.tag_counts, P.TAG_COUNTS_SQL),
    (P.post_type_mix, P.POST_TYPE_MIX_SQL),
    (P.search_posts_by_tag, P.SEARCH_POSTS_BY_TAG_SQL),
    (P.search_posts_by_month, P.SEARCH_POSTS_BY_MONTH_SQL),
    (P.sliding_tag_months, P.SLIDING_TAG_MONTHS_SQL),
    (P.trending_tags, P.TRENDING_TAGS_SQL),
    (P.labelled_posts, P.LABELLED_POSTS_SQL),
    (P.lookup_posts, P.LOOKUP_POSTS_SQL),
    (P.search_titles, P.SEARCH_TITLES_SQL),
    (P.count_by_type, P.COUNT_BY_TYPE_SQL),
    (P.tag_answer_times, P.TAG_ANSWER_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, path), duck(path), sql)


def test_dump_report_side_reports(spark, sf_small, tmp_path):
    from quayside.plans.inputs import post_lines
    con = duck(sf_small)
    report = P.dump_report(post_lines(spark, sf_small), str(tmp_path / "dump"), "2014-07")
    posts = con.execute(P.TAGGED_POSTS_SQL).fetchall()
    month_n = con.execute(P.POSTS_IN_MONTH_SQL).fetchall()
    assert report.month_total.first()["n"] == len(month_n)
    assert report.tag_total.first()["n"] == len(con.execute(P.QUESTIONS_WITH_TAG_SQL).fetchall())
    assert [tuple(r) for r in report.timeline.collect()] == sorted(
        con.execute(P.TAG_TIMELINE_SQL).fetchall())
    assert [tuple(r) for r in report.busiest.collect()] == con.execute(P.BUSIEST_MONTH_SQL).fetchall()
    assert report.posts.count() == len(posts)
    assert report.rejected.count() == len(con.execute(P.REJECTED_POST_LINES_SQL).fetchall())


def test_dump_report_reads_a_text_dump(spark, tmp_path):
    from quayside.sources.files import read_lines
    from tests.test_edge_cases import DUMP
    path = tmp_path / "dump.xml"
    path.write_text("\n".join(DUMP) + "\n", encoding="utf-8")
    report = P.dump_report(read_lines(spark, str(path)), str(tmp_path / "out"), "2014-07", "storm")
    assert sorted(r["postid"] for r in report.posts.collect()) == [1, 2, 3, 4, 5, 6]
    assert report.month_total.first()["n"] == 2
    assert [tuple(r) for r in report.busiest.collect()] == [("2014-08", 2)]
    assert report.rejected.count() == 5
