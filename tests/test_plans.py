"""Plan checks: filters and column selections reach the scans, trailing reports
over the stored mart read only their dates, and no job evaluates Python."""

import inspect

import pytest

from playpulse.operators.staging import stage_events
from playpulse.plans import analyses, checks, mart, reports
from playpulse.plans.storage import read_by_date
from playpulse.schemas import MART
from playpulse.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lazy_jobs(module):
    return [(f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn) for name, fn in inspect.getmembers(module)
            if name.endswith("_job") and inspect.isfunction(fn) and fn.__module__ == module.__name__]


def test_event_filter_and_payload_fields_reach_the_scan(spark, sf001):
    plan = _plan(stage_events(read_table(spark, sf001, "app_events")).select("event_id", "duration_seconds"))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,activity_exit)]" in plan
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "duration" in schema and "child_id" not in schema and "device_id" not in schema
    assert "loading_time" not in schema and "context" not in schema


def test_trailing_report_over_stored_mart_reads_only_its_dates(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/engagement_mart"
    mart.build_engagement_mart(*(read_table(spark, sf001, t) for t in ("app_events", "app_users", "activities")),
                               scratch_dir, publish_as=None)
    plan = _plan(reports.slice_os(read_by_date(spark, path, MART), as_of="2024-03-31"))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and "PartitionFilters: [isnotnull(date" in scan[0] and "2024-03-24" in scan[0]


@pytest.mark.parametrize("name,job", _lazy_jobs(reports) + _lazy_jobs(analyses) + _lazy_jobs(checks),
                         ids=lambda v: v if isinstance(v, str) else "")
def test_no_python_evaluation(spark, sf001, name, job):
    plan = _plan(job(spark, sf001))
    assert not [node for node in PYTHON_NODES if node in plan], name
