"""Helpers of the corpus tests."""

import pytest


@pytest.fixture()
def texts(spark):
    """Make a table of documents from texts, with ids from 0."""

    def make(values, **more):
        rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(values)]
        kinds = "".join(f", {k} string" for k in more)
        return spark.createDataFrame(rows, f"doc_id bigint, text string{kinds}")

    return make
