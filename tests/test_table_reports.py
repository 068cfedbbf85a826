"""Jobs over the message log, the sales tables and the follow graph against their SQL, also on dirty tables."""

import pytest
from compare import assert_same

from tessera.plans import graph, logs, sales, streams

JOBS = [
    (logs.consumer_lag, logs.CONSUMER_LAG_SQL),
    (sales.sales_reconciliation, sales.SALES_RECONCILIATION_SQL),
    (graph.follow_suggestions, graph.FOLLOW_SUGGESTIONS_SQL),
    (streams.stream_latest_messages, streams.STREAM_LATEST_MESSAGES_SQL),
    (streams.stream_account_sessions, streams.STREAM_ACCOUNT_SESSIONS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql):
    for data_dir in (small_dir, odd_dir):
        assert_same(job(spark, data_dir), data_dir, sql)


def test_reconciliation_adds_up_to_the_yearly_reports(spark, small_dir):
    rows = sales.sales_reconciliation(spark, small_dir).collect()
    reported = sum(r["total_amount"] for r in sales.yearly_sales(spark, small_dir).collect())
    assert sum(r["reported_amount"] for r in rows) == pytest.approx(reported)
    assert len(rows) == 4
