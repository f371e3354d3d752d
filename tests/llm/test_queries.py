import pytest

from msgscan.llm import queries, queries_sql
from tests.llm.corpora import run_sql
from tests.support import assert_same_rows, collect_rows

SQL_BY_JOB = {
    queries.web_archives: queries_sql.WEB_ARCHIVES_SQL,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION_SQL,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        collect_rows(job(spark, data_dir)), run_sql(data_dir, SQL_BY_JOB[job])
    )
