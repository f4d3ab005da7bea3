"""Physical plans: filters reach the Parquet reader and no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from rdfloom.plans import graphs, layout, loading, queries, workload


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_pattern_filters_are_pushed_into_the_scan(spark, sf_small):
    plan = _plan(queries.match_class_members(spark, sf_small))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and any("EqualTo(p," in line and "EqualTo(o," in line for line in pushed), plan
    assert "ReadSchema: struct<s:string,p:string,o:string>" in plan or "ReadSchema: struct<p:string,o:string,s:string>" in plan


@pytest.mark.parametrize("job", [
    loading.load_report, graphs.entities, graphs.class_pair_cardinality, queries.cyclic_query,
    workload.match_workload, layout.place_triples, graphs.approx_predicate_statistics,
])
def test_no_python_udfs(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, (job.__name__, marker)
