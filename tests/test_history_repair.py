"""Mending overlapping histories, and the period check that the result has to pass."""

from __future__ import annotations

import datetime as dt
import random
import re
from contextlib import redirect_stdout
from dataclasses import replace
from io import StringIO

from custodia.operators import temporal
from custodia.operators.history_repair import repair_history
from custodia.operators.temporal import VersionedTable
from helpers import person_frame, person_row


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def holders(versions, live: dict, key: int, n: int):
    """The version of ``key`` that holds on day ``n``, straight from the definition."""
    valid = [v for v in versions if v[0] == key and v[1] <= n < v[2] and n < live.get(key, 1e9)]
    return max(valid, key=lambda v: (v[1], v[2], [-ord(c) for c in v[3]]), default=None)


def table(spark, versions, live: dict) -> VersionedTable:
    return VersionedTable(person_frame(spark, [person_row(k, "now", day(n)) for k, n in live.items()]),
                          person_frame(spark, [person_row(k, name, day(a), day(b)) for k, a, b, name in versions]),
                          ("business_entity_id",))


def test_every_day_keeps_its_version(spark):
    rng = random.Random(11)
    # Made-up versions: many overlaps and equal starts, empty and inverted periods, copies, one key with most rows.
    versions = [(rng.choice([1, 1, 1, 2, 3, 4, 5, 6]), a := rng.randrange(90), a + rng.choice([-3, 0, 1, 2, 5, 9, 40, 70]), rng.choice("abc"))
                for _ in range(400)]
    versions += versions[:20]
    live = {1: 80, 2: 40, 3: 0, 4: 200}
    mended = repair_history(table(spark, versions, live))
    assert temporal.check_consistency(mended).count() == 0
    rows = [(r.business_entity_id, (r.sys_start - day(0)).days, (r.sys_end - day(0)).days, r.first_name) for r in mended.history.collect()]
    for key in range(1, 7):
        for n in range(-1, 170):
            want = holders(versions, live, key, n)
            found = [r for r in rows if r[0] == key and r[1] <= n < r[2]]
            assert [r[3] for r in found] == ([want[3]] if want else []), (key, n)
    # Each row is one unbroken period, as long as it can be.
    for key, start, end, _ in rows:
        assert holders(versions, live, key, start - 1) != holders(versions, live, key, start)
        assert len({holders(versions, live, key, n) for n in range(start, end)}) == 1
    again = repair_history(replace(mended, history=spark.createDataFrame(mended.history.collect(), mended.history.schema)))
    assert sorted(again.history.collect()) == sorted(mended.history.collect())


def test_clean_and_empty_histories_stay(spark):
    clean = table(spark, [(1, 0, 5, "a"), (1, 5, 9, "b"), (1, 12, 20, "c"), (2, 0, 3, "d")], {1: 20})
    assert sorted(repair_history(clean).history.collect()) == sorted(clean.history.collect())
    assert repair_history(table(spark, [], {1: 20})).history.count() == 0


def test_period_check_reads_each_table_once(spark, scratch):
    vt = table(spark, [(1, 0, 5, "a"), (1, 3, 6, "b")], {1: 20})
    for name in ("current", "history"):
        getattr(vt, name).write.parquet(f"{scratch}/{name}")
    stored = VersionedTable(*(spark.read.parquet(f"{scratch}/{n}") for n in ("current", "history")), vt.keys)
    broken = temporal.check_consistency(stored)
    broken.collect()
    with redirect_stdout(StringIO()) as text:
        broken.explain("formatted")
    final = text.getvalue().split("Initial Plan")[0]
    assert len(re.findall(r"^[ :+*|-]*Scan parquet", final, re.M)) == 2, final
