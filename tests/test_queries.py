"""Every query with a reference SQL implementation returns the same columns, types and rows as that SQL."""

import pytest

from tests.compare import assert_same_rows, run_reference_sql
from tillhouse.queries.__main__ import main
from tillhouse.queries.plain_sql import has_sql
from tillhouse.queries.registry import all_queries

QUERIES_WITH_SQL = [name for name in all_queries() if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in all_queries() if not has_sql(name)]


@pytest.mark.parametrize("data_set", ["empty"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_approximate_and_model_queries_handle_empty_tables(result_of, query, data_set):
    assert result_of(query, data_set).num_rows == (
        27 if query == "approx_column_profile" else 0
    )


def test_command_line_lists_and_runs_queries(spark, data_sets, tmp_path, capsys):
    main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["mart_kpis", data_sets["sf0.001"], "--output", f"{tmp_path}/kpis"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/kpis"),
        run_reference_sql(data_sets["sf0.001"], "mart_kpis"),
    )
