"""The change log over deliveries that arrive in several runs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from rdfloom.streaming import changes

SCHEMA = "file string, ingested_at timestamp, line string"


def _deliveries(seed):
    """Made-up deliveries of three files; some are empty, some share their time, lines repeat and are spelled differently."""
    r = random.Random(seed)
    start = datetime(2026, 1, 1)
    found = {}
    for day in range(12):
        for file in r.sample("abc", r.randrange(1, 3)):
            terms = r.sample(range(6), r.randrange(4))
            found[file, start + timedelta(days=day)] = ["# no triple", *[r.choice(["<s{}> <p> <o> .", "<s{}>  <p>\t<o>", "<s{0}> <p> <o>."]).format(i) for i in terms for _ in range(2)]]
    return found


def _log(deliveries):
    current, log, before = {}, [], set()
    for at in sorted({t for _, t in deliveries}):
        current |= {file: {line.split()[0] for line in lines if line[0] != "#"} for (file, t), lines in deliveries.items() if t == at}
        now = set().union(*current.values())
        log += [(at, s, "add") for s in now - before] + [(at, s, "remove") for s in before - now]
        before = now
    return sorted(log)


def _rows(log):
    return sorted((r.changed_at, r.s, r.change) for r in log.collect())


def test_log_goes_on_where_it_ended(spark, tmp_path):
    deliveries = _deliveries(3)
    folder, base = f"{tmp_path}/deliveries", f"{tmp_path}/log"
    for days in (5, 6, 12):
        some = {k: v for k, v in deliveries.items() if k[1] <= datetime(2026, 1, 1) + timedelta(days=days)}
        lines = spark.createDataFrame([(*k, x) for k, v in some.items() for x in v], SCHEMA)
        changes.store_deliveries(spark, lines, folder)
        found = changes.follow_deliveries(spark, folder, base)
        assert _rows(found) == _log(some)
    assert _rows(changes.follow_deliveries(spark, folder, base)) == _log(deliveries)


def test_a_batch_run_again_changes_nothing(spark, tmp_path):
    deliveries = _deliveries(8)
    lines = spark.createDataFrame([(*k, x) for k, v in deliveries.items() for x in v], SCHEMA)
    middle = datetime(2026, 1, 6)
    for batch, some in ((0, lines.where(lines.ingested_at <= middle)), (0, lines.where(lines.ingested_at <= middle)), (1, lines.where(lines.ingested_at > middle))):
        changes.apply_batch(some, batch, str(tmp_path))
    assert _rows(changes._saved(spark, str(tmp_path), "log", 2)) == _log(deliveries)
    with pytest.raises(ValueError, match="came later"):
        changes.apply_batch(lines, 2, str(tmp_path))
