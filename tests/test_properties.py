"""Property tests: random versioned updates against a dictionary of snapshots, and random
overlapping audit batches against one load of the whole log."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custodia.operators import temporal
from custodia.operators.archive import AuditArchive
from custodia.operators.ingest import Quarantine, ingest_audit_batch
from custodia.operators.temporal import VersionedTable
from custodia.schemas import ARCHIVE_COLUMNS, PERSON_KEY
from helpers import T0, person_frame, person_row, raw_frame, raw_record

KEYS = [1, 2, 3, 4]
NAMES = ["ann", "bo", "cy"]
SLOW = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(st.sets(st.sampled_from(KEYS), min_size=1), st.sampled_from(NAMES)),
                min_size=1, max_size=4))
def test_updates_and_repair_against_snapshots(spark, ops):
    state = {k: "ann" for k in KEYS}
    snapshots = {}
    vt = VersionedTable(person_frame(spark, [person_row(k, "ann") for k in KEYS]),
                        person_frame(spark, [person_row(9, "x")]).limit(0), tuple(PERSON_KEY))
    day = dt.datetime(2026, 1, 1)
    snapshots[day - dt.timedelta(hours=1)] = dict(state)
    for i, (keys, name) in enumerate(ops):
        commit = day + dt.timedelta(days=i)
        vt = temporal.versioned_update(vt, F.col("business_entity_id").isin(sorted(keys)),
                                       {"first_name": F.lit(name)}, commit.isoformat(sep=" "))
        for k in keys:
            state[k] = name
        snapshots[commit + dt.timedelta(hours=1)] = dict(state)
    for t, want in snapshots.items():
        got = {r.business_entity_id: r.first_name
               for r in temporal.as_of(vt, t.isoformat(sep=" ")).collect()}
        assert got == want
    assert temporal.check_consistency(vt).count() == 0
    clean = min(snapshots)
    fixed = temporal.repair_from(vt, clean.isoformat(sep=" "), ["first_name"],
                                 (day + dt.timedelta(days=30)).isoformat(sep=" "))
    assert {r.business_entity_id: r.first_name for r in fixed.current.collect()} == snapshots[clean]
    assert temporal.check_consistency(fixed).count() == 0


def _archive_rows(archive):
    return Counter(tuple(r[c] for c in ARCHIVE_COLUMNS) for r in archive.read().collect())


@SLOW
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(1, 2), st.sampled_from(["a", "b"])),
                min_size=1, max_size=14),
       st.integers(2, 5), st.integers(0, 3))
def test_overlapping_batches_equal_one_load(spark, specs, width, overlap):
    records = [raw_record(event_time=T0 + dt.timedelta(hours=h), sequence_number=s,
                          statement=text, audit_file_offset=i)
               for i, (h, s, text) in enumerate(specs)]
    root = tempfile.mkdtemp(prefix="custodia-prop-")
    one = AuditArchive(spark, os.path.join(root, "one"))
    ingest_audit_batch(spark, raw_frame(spark, records), one,
                       Quarantine(spark, os.path.join(root, "q1")), os.path.join(root, "s1"))
    many = AuditArchive(spark, os.path.join(root, "many"))
    q = Quarantine(spark, os.path.join(root, "q2"))
    start = 0
    while start <= 11:
        window = [r for r in records
                  if start <= (r["event_time"] - T0).total_seconds() / 3600 < start + width + overlap]
        if window:
            ingest_audit_batch(spark, raw_frame(spark, window), many, q, os.path.join(root, "s2"))
        start += width
    assert _archive_rows(many) == _archive_rows(one)
