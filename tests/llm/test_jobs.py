import re

import duckdb
import pytest

from hopledger.jobs import get_cross_check_sql
from hopledger.llm import jobs
from tests.support.datasets import to_multiset, collect_rows, arrow_to_tuples

JOBS_WITH_SQL = [
    jobs.chat_read_back,
    jobs.repeated_passages,
    jobs.near_duplicates,
    jobs.quality_verdicts,
    jobs.archived_pages,
    jobs.top_collocations,
    jobs.embedding_duplicates,
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_cross_check_sql(spark, small_data, job):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "embeddings", "conversations"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{small_data}/{table_name}.parquet'"
            )
        expected = connection.sql(get_cross_check_sql(job)).to_arrow_table()
    assert to_multiset(
        collect_rows(job(spark, small_data), *expected.column_names)
    ) == to_multiset(arrow_to_tuples(expected))


@pytest.mark.parametrize("job", [jobs.quality_verdicts, jobs.pseudonymized_documents])
def test_row_level_job_has_no_python_udf_or_shuffle(spark, tiny_data, capsys, job):
    session = spark.newSession()
    session.conf.set(jobs.PSEUDONYM_KEY_SETTING, "made up for this test")
    job(session, tiny_data).explain()
    assert not re.findall("Python|InArrow|InPandas|Exchange", capsys.readouterr().out)


def test_warns_when_using_public_default_key(spark, tiny_data):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        jobs.pseudonymized_documents(spark, tiny_data)


def test_repeated_passages_reuses_one_shuffle_across_passes(spark, tiny_data, capsys):
    result_df = jobs.repeated_passages(spark, tiny_data)
    result_df.collect()
    result_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


@pytest.mark.parametrize("job", [jobs.chat_examples, jobs.conversation_repairs])
def test_returns_one_row_per_conversation(spark, tiny_data, job):
    conv_ids_df = (
        jobs.read_table(spark, tiny_data, "conversations").select("conv_id").distinct()
    )
    assert to_multiset(collect_rows(job(spark, tiny_data), "conv_id")) == to_multiset(
        collect_rows(conv_ids_df)
    )
