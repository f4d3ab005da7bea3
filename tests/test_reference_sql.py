"""Each job with a reference SQL statement returns the same bag of rows as DuckDB."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import diff

MODULES = [
    "rdfloom.plans.loading",
    "rdfloom.plans.patterns",
    "rdfloom.plans.graphs",
    "rdfloom.plans.layout",
    "rdfloom.plans.queries",
    "rdfloom.plans.extended_queries",
    "rdfloom.plans.identity",
    "rdfloom.streaming.changes",
    "rdfloom.streaming.ingest",
]
SHARED = {"TRIPLES_SQL", "GRAPH_SQL", "LINE_RE_RE2"}


def _cases():
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper() and attr not in SHARED:
                yield pytest.param(m, attr[:-4].lower(), attr, id=attr[:-4].lower())


@pytest.mark.parametrize("module,name,sql", list(_cases()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, module, name, sql, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} data")
    mod = importlib.import_module(module)
    df = getattr(mod, name)(spark, d)
    n_spark, n_ref, only_spark, only_ref = diff(df, d, getattr(mod, sql))
    assert not only_spark and not only_ref, (n_spark, n_ref, only_spark, only_ref)
