"""The load report of a small dataset."""

from __future__ import annotations

import datetime
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from rdfloom.plans.loading import load_report


def test_triples_are_counted_without_moving_their_terms(spark, capsys):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = ["<a> <b> <c> .", "<a>  <b> <c>", '<a> <b> "c d" .', '<a> <b> "c" .', "# none", "<a> <b>"]
    pq.write_table(pa.table({
        "file": ["f"] * 6, "line_no": list(range(6)), "line": lines,
        "ingested_at": [datetime.datetime(2024, 1, 1)] * 6}), os.path.join(folder, "nt_lines.parquet"))
    report = load_report(spark, folder)
    assert [tuple(r)[2:] for r in report.collect()] == [(6, 1, 1, 4, 3)]
    report.explain()
    assert not re.search(r"keys=\[[^\]]*[\[ ]s#", capsys.readouterr().out)
