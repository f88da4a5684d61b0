"""What the optimizer makes of decoding jobs."""

from __future__ import annotations

from collections import Counter

import pytest
from landing import data_dir

from attestlake.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job, calls",
    [
        (jobs.instructions_flat, {"_base58_to_binary": 1}),
        (jobs.decode_rejects, {"_base58_to_binary": 1, "decode": 1}),
        (jobs.schemas_raw, {"_base58_to_binary": 1, "decode": 1}),
        (jobs.decode_event_logs, {"decode": 1}),
        (jobs.attestation_accounts, {"decode": 1}),
        # Reports over several tables read and decode every instruction once.
        *[
            (job, {"_base58_to_binary": 1, "decode": 1})
            for job in (
                jobs.table_status, jobs.data_summary, jobs.instruction_distribution, jobs.data_freshness,
                jobs.daily_activity, jobs.core_instruction_counts, jobs.authority_influence, jobs.authority_totals,
            )
        ],
    ],
)
def test_python_functions_run_once_a_row(spark, job, calls):
    # A frame that another test has cached would show in the plan.
    spark.catalog.clearCache()
    lines = [line for line in _plan(job(spark, data_dir("sf0.001"))).splitlines() if "ArrowEvalPython" in line]
    got = Counter(line.split("ArrowEvalPython [")[1].split("(")[0] for line in lines)
    assert got == calls


def test_reports_without_the_transaction_hash_skip_the_transactions(spark):
    assert "signatures" in _plan(jobs.schemas_raw(spark, data_dir("sf0.001")))
    assert "signatures" not in _plan(jobs.schema_performance(spark, data_dir("sf0.001")))
