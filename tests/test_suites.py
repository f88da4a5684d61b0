"""Each report of a suite has the rows that it has on its own."""

from __future__ import annotations

import json

import pytest
from landing import data_dir
from pyspark.sql import functions as F

from attestlake.plans import jobs

HEALTH = [
    "table_status", "data_summary", "instruction_distribution", "top_authorities", "complex_schemas", "recent_activity",
    "data_freshness", "authority_overview",
]
ECOSYSTEM = [
    "authority_influence", "schema_performance", "schema_complexity", "daily_activity", "closure_patterns",
    "tokenized_analysis", "tokenization_impact",
]


@pytest.mark.parametrize(("suite", "names"), [(jobs.health_suite, HEALTH), (jobs.ecosystem_suite, ECOSYSTEM)])
def test_suite_rows_equal_those_of_its_reports(spark, suite, names):
    folder = data_dir("sf0.001")
    rows = suite(spark, folder).collect()
    assert [name for _, name in sorted({(r.report_order, r.report) for r in rows})] == names
    for name in names:
        report = getattr(jobs, name)(spark, folder)
        alone = report.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")).collect()
        found = [json.loads(r.row) for r in rows if r.report == name]
        assert sorted(map(str, found)) == sorted(str(json.loads(r.row)) for r in alone), name
        assert found
