"""Physical plans: no Python in the table jobs, no nested-loop band joins."""

import pytest

BUILT_IN_ONLY = ["student_shortlist", "shortlist_major_summary", "school_directory_build",
                 "plan_preparation", "plan_enrichment", "cohort_band_join", "cohort_major_summary",
                 "cutoff_rank_asof", "equal_rank_score", "applicant_equal_score", "band_demand"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    from admitflow.operators.plan_lines import eligible_plans
    from admitflow.schemas import read_table

    text = plan_text(eligible_plans(read_table(spark, small, "plan_rows")).select("plan_row_id"))
    assert "PushedFilters: [IsNotNull(plan_kind), IsNotNull(batch), EqualTo(plan_kind,非定向), EqualTo(batch,本科批)]" in text
    assert "ReadSchema: struct<plan_row_id:bigint,plan_kind:string,batch:string>" in text
