"""Physical plans: built-in expressions only, pruned scans, no unpartitioned windows over data."""

import re

import pytest

from riskloom.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _windows(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]


@pytest.mark.parametrize(
    "job",
    [jobs.roc_curve, jobs.evaluate_optimal, jobs.apply_threshold, jobs.drop_duplicate_rows, jobs.stratified_split],
)
def test_no_python_udf_and_partitioned_windows(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in _windows(plan):
        # Window [exprs], [partition keys], [order keys]: the partition list is never empty.
        parts = re.findall(r"\[([^\[\]]*)\]", line)
        assert len(parts) >= 2 and parts[1].strip(), line


def test_flag_job_reads_only_its_columns(spark, small_dir):
    plan = _plan(jobs.map_flags(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"loan_id", "has_mortgage", "has_dependents", "has_co_signer"}


def test_latest_run_scores_are_filtered_before_evaluation(spark, small_dir):
    plan = _plan(jobs.evaluate_latest_runs(spark, small_dir))
    assert "LeftSemi" in plan or "BroadcastHashJoin" in plan
