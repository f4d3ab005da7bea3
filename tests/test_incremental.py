"""Incremental upserts over a dataset that receives a corrected delivery."""

from __future__ import annotations

import datetime
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from compare import diff
from rdfloom.streaming import ingest

TABLES = ("nt_lines", "schema_lines", "bgp_patterns", "prefixes", "manual_class_index", "same_as_lines")


def _copy(src: str) -> str:
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in TABLES:
        pq.write_table(pq.read_table(os.path.join(src, f"{t}.parquet")), os.path.join(dst, f"{t}.parquet"))
    return dst


def _add_correction(folder: str) -> None:
    """Re-deliver the first file a day later with every third line dropped."""
    path = os.path.join(folder, "nt_lines.parquet")
    lines = pq.read_table(path)
    first = sorted(set(lines.column("file").to_pylist()))[0]
    mine = lines.filter(pc.equal(lines.column("file"), first))
    latest = max(mine.column("ingested_at").to_pylist())
    mine = mine.filter(pc.equal(mine.column("ingested_at"), pa.scalar(latest, mine.schema.field("ingested_at").type)))
    keep = [i for i in range(mine.num_rows) if i % 3 != 0]
    fixed = mine.take(pa.array(keep))
    later = latest + datetime.timedelta(days=1)
    col = fixed.schema.get_field_index("ingested_at")
    fixed = fixed.set_column(col, fixed.schema.field(col), pa.array([later] * fixed.num_rows, fixed.schema.field(col).type))
    pq.write_table(pa.concat_tables([lines, fixed]), path)


def test_upsert_applies_a_correction(spark, sf_small):
    folder = _copy(sf_small)
    before = ingest.incremental_layout_upsert(spark, folder)
    n_before = before.count()
    _add_correction(folder)
    after = ingest.incremental_layout_upsert(spark, folder)
    n_spark, n_ref, only_spark, only_ref = diff(after, folder, ingest.INCREMENTAL_LAYOUT_UPSERT_SQL)
    assert not only_spark and not only_ref, (n_spark, n_ref, only_spark, only_ref)
    assert n_spark < n_before
    again = ingest.incremental_layout_upsert(spark, folder)
    assert again.count() == n_spark
    latest = ingest.latest_delivery_triples(spark, folder)
    n_spark, n_ref, only_spark, only_ref = diff(latest, folder, ingest.LATEST_DELIVERY_TRIPLES_SQL)
    assert not only_spark and not only_ref


def test_small_files_share_a_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, out = os.path.join(folder, "lines"), os.path.join(folder, "out")
    os.mkdir(lines)

    def deliver(name: str, *objects: str) -> None:
        pq.write_table(pa.table({
            "file": [name] * len(objects), "line_no": list(range(len(objects))), "line": [f"<a> <b> <{o}> ." for o in objects],
            "ingested_at": [datetime.datetime(2024, 1, 1)] * len(objects)}), os.path.join(lines, name + ".parquet"))

    def ingest_all() -> tuple[list[str], int]:
        ingest.start_triple_stream(spark, lines, out)
        commits = [f for f in os.listdir(f"{out}/_checkpoints/triples/commits") if f.isdigit()]
        return sorted(r.o for r in spark.read.parquet(f"{out}/triples").collect()), len(commits)

    for i in range(4):
        deliver(f"f{i}", "same", f"o{i}")
    first, batches = ingest_all()
    assert first == ["<o0>", "<o1>", "<o2>", "<o3>", "<same>"] and batches <= 2
    deliver("late", "same", "new")
    assert ingest_all()[0] == ["<new>", *first]


def test_state_does_not_hold_long_literals(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, out = os.path.join(folder, "lines"), os.path.join(folder, "out")
    os.mkdir(lines)
    rnd = random.Random(3)
    texts = ["".join(rnd.choices("0123456789abcdef", k=20_000)) for _ in range(100)]
    pq.write_table(pa.table({
        "file": ["f"] * 200, "line_no": list(range(200)), "line": [f'<a> <b> "{t}" .' for t in texts * 2],
        "ingested_at": [datetime.datetime(2024, 1, 1)] * 200}), os.path.join(lines, "f.parquet"))
    ingest.start_triple_stream(spark, lines, out)
    assert sorted(r.o for r in spark.read.parquet(f"{out}/triples").collect()) == sorted(f'"{t}"' for t in texts)
    state = sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(f"{out}/_checkpoints/triples/state") for f in files)
    assert state < 500_000
