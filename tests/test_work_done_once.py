"""Steps that read their rows several times read them from files, not from the raw table anew."""

from pricelens.plans import daily_run, dashboard
from pricelens.sources.tables import read


def watch(monkeypatch, module, name):
    """For every call of a function, whether its first argument still has to be computed with a shuffle."""
    seen, function = [], getattr(module, name)

    def watched(df, *args, **kwargs):
        seen.append("Exchange" in df._jdf.queryExecution().executedPlan().toString())
        return function(df, *args, **kwargs)

    monkeypatch.setattr(module, name, watched)
    return seen


def test_dashboard_payloads_share_stored_rows(spark, small, monkeypatch):
    seen = watch(monkeypatch, dashboard, "kpis")
    dashboard.dashboard_export_job(spark, small)
    assert seen == [False]


def test_daily_run_models_read_stored_staging_rows(spark, small, monkeypatch):
    seen = watch(monkeypatch, daily_run, "latest_load_time")
    daily_run.daily_batch_run_job(spark, small)
    assert seen == [False]
