"""Shape of the physical plans: no Python per row, one scan per input,
documents parsed once, and two joins in the feature table."""

from ledgerlens import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_shape(spark, sf001):
    plan = _plan(jobs.user_features_frame(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FileScan parquet") == 3
    assert plan.count("Join") == 2
    assert plan.count("from_json(StructField(amount") == 1
    assert plan.count("from_json(StructField(id") == 1


def test_document_queries_stay_in_the_jvm(spark, sf001):
    for job in (jobs.monthly_ledger_summary, jobs.flatten_full_path, jobs.json_key_census, jobs.validation_report,
                jobs.running_balance, jobs.transaction_gap_stats):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "MapInPandas" not in plan
