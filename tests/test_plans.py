"""Plan checks: every batch job stays in the JVM (no Python evaluation in its physical plan)."""

import os

import pytest

from adlens.__main__ import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF", "MapInArrow")

BATCH_JOBS = sorted(name for name in jobs() if not name.startswith("stream_"))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_plan_has_no_python(spark, data_root, name):
    df = jobs()[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan], name
