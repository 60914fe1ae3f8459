"""The classifier of personal-data assets on made-up inventories."""

from __future__ import annotations

import random

from custodia.operators.asset_discovery import discover_personal
from custodia.schemas import DATA_ASSETS_SCHEMA
from helpers import raw_frame, raw_record


def asset(i: int, schema: str, sensitivity: str | None) -> tuple:
    row = {"asset_id": i, "server_instance_name": "node-a", "database_name": "crm", "schema_name": schema, "object_name": f"t_{i}",
           "object_id": i, "object_type": "USER_TABLE", "sensitivity": sensitivity}
    return tuple(row.get(f.name) for f in DATA_ASSETS_SCHEMA.fields)


def scores(spark, assets, records):
    return {r.asset_id: r for r in discover_personal(spark.createDataFrame(assets, DATA_ASSETS_SCHEMA), raw_frame(spark, records)).collect()}


def test_names_and_use_tell_personal_assets(spark):
    rng = random.Random(5)
    assets, records, truth = [], [], {}
    for i in range(300):  # half of the personal assets show it by their schema, half only by the columns that statements name
        truth[i], by_name = rng.random() < 0.4, rng.random() < 0.5
        assets.append(asset(i, "people" if truth[i] and by_name else "sales", None if i % 7 == 0 else "personal" if truth[i] else "internal"))
        column = "last_name" if truth[i] and not by_name else "amount"
        records.append(raw_record(object_id=i, statement=f"SELECT {column} FROM t_{i}"))
    got = scores(spark, assets, [*records, raw_record(object_id=None), raw_record(object_id=3, statement=None, action_id=None)])
    assert set(got) == {i for i in range(300) if i % 7 == 0 or i % 5 == 0}
    assert all(r.is_personal == truth[i] and 0 <= r.personal_probability <= 1 for i, r in got.items())
    # The own classification of an asset that is kept out changes nothing.
    blind = [asset(i, a[3], None) if i % 5 == 0 else a for i, a in enumerate(assets)]
    again = scores(spark, blind, [*records, raw_record(object_id=None), raw_record(object_id=3, statement=None, action_id=None)])
    assert {i: r.personal_probability for i, r in again.items()} == {i: r.personal_probability for i, r in got.items()}


def test_nothing_to_tell_apart(spark):
    assert {i: r.personal_probability for i, r in scores(spark, [asset(1, "a", "personal"), asset(2, "a", None)], []).items()} == {2: 1.0}
    assert {i: r.personal_probability for i, r in scores(spark, [asset(5, "a", "personal"), asset(2, "a", None)], []).items()} == {5: 0.0, 2: 0.0}
    assert scores(spark, [], []) == {}


def test_scores_do_not_read_the_log_again(spark, scratch):
    """The log is by far the largest input; every use of the scores used to read it anew."""
    raw_frame(spark, [raw_record(object_id=1)]).write.parquet(f"{scratch}/log")
    assets = [asset(i, "people" if i % 2 else "sales", "personal" if i % 2 else "internal") for i in range(40)]
    got = discover_personal(spark.createDataFrame(assets, DATA_ASSETS_SCHEMA), spark.read.parquet(f"{scratch}/log"))
    assert got.count() == 8 and not [f for f in got.inputFiles() if f"{scratch}/log" in f]
