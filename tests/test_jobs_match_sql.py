"""Check that every job expressible in SQL returns the same result as its reference query."""

import pytest

from faregauge.cli import table_jobs
from faregauge.plans import sql
from tests.support import assert_same_table, query


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_same_table(
        table_jobs()[name](spark, sample_dir), query(sample_dir, sql.load_query(name))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_dirty_data_without_broadcasts(spark, rough_dir, name):
    expected = query(rough_dir, sql.load_query(name))
    assert expected.num_rows
    assert_same_table(table_jobs()[name](spark, rough_dir), expected)
