"""Every report with a DuckDB reference query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from formbook.reports import discover_reports
from tests.compare import assert_same_rows, run_sql


def build_report_cases() -> list:
    cases = []
    for name, report in discover_reports().items():
        sql_module_name = f"{report.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            sql = getattr(
                importlib.import_module(sql_module_name), f"{name.upper()}_SQL", None
            )
            cases += [pytest.param(report, sql, id=name)] if sql else []
    return cases


@pytest.mark.parametrize(("report", "sql"), build_report_cases())
def test_report_matches_sql(spark, data_dir, report, sql):
    assert_same_rows(report(spark, data_dir), run_sql(sql, data_dir))
