"""Warehouse reports and post binning against their DuckDB statements."""

import pytest

from tests.conftest import duck, duck_rows, rows_of
from tidemark.plans import posts as P
from tidemark.plans import reports as R
from tidemark.sources.tables import read_table

REPORTS = [
    (R.keyword_filter, R.KEYWORD_FILTER_SQL),
    (R.top_reposted, R.TOP_REPOSTED_SQL),
    (R.latest_matching, R.LATEST_MATCHING_SQL),
    (R.export_posts, R.EXPORT_POSTS_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=lambda v: getattr(v, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_report_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    got = job(read_table(spark, folder, "tweet_messages"))
    want = duck_rows(duck(folder), sql)
    assert rows_of(got) == want


def test_post_minute_bins_match_sql(spark, sf_dir):
    got = P.post_minute_bins(read_table(spark, sf_dir, "post_exports"))
    want = duck_rows(duck(sf_dir), P.POST_MINUTE_BINS_SQL)
    assert rows_of(got) == want
    assert len(want) > 100


def test_post_minute_bins_odd_rows(spark, odd_dir):
    got = P.post_minute_bins(read_table(spark, odd_dir, "post_exports"))
    assert rows_of(got) == duck_rows(duck(odd_dir), P.POST_MINUTE_BINS_SQL)


def test_engagement_threshold_is_a_parameter(spark, sf_dir):
    msgs = read_table(spark, sf_dir, "tweet_messages")
    assert R.engagement_corr(msgs).count() == 0
    small = R.engagement_corr(msgs, min_rows=0).collect()
    assert small and all(r.c > 0 for r in small)
    assert all(r.corr is None or -1.0 - 1e-9 <= r.corr <= 1.0 + 1e-9 for r in small)
