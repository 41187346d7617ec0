"""Duplicate memberships, repaired rows and erased members on made-up tables."""

from __future__ import annotations

import glob
import os
import random
import tempfile

import numpy as np
import pytest
from loyalty_lens.plans import erasure
from loyalty_lens.plans.erasure import erase_members

from test_lifecycle import activity_of, month

SCHEMA = "record string, province string, city string, postal_code string, gender string, education string, salary double, marital_status string"


def _person(draw: random.Random) -> list:
    letters, digits = "ABCEGHJKLM", "0123456789"
    postal = "".join(draw.choice(letters if k % 2 == 0 else digits) for k in range(6))
    return [
        draw.choice(["Ontario", "Québec"]), draw.choice(["Kingsport", "Belcrest", "Thornford", "Maple Ridge"]), f"{postal[:3]} {postal[3:]}",
        draw.choice(["Male", "Female", None]), draw.choice(["Bachelor", "College"]), draw.choice([None, float(draw.randrange(30_000, 99_000))]), draw.choice(["Married", "Single"]),
    ]


@pytest.mark.parametrize("few", [0, 1_000])
def test_erased_members_leave_no_file_behind(spark, monkeypatch, few):
    monkeypatch.setattr(erasure, "FEW_REQUESTS", few)
    folder = tempfile.mkdtemp(prefix="loyalty-erasure-")
    rows = [month(n, 2017, m) for n in (1, 2, 2, None) for m in range(1, 7)]
    tables = {name: os.path.join(folder, name) for name in ("activity", "untouched")}
    activity_of(spark, *rows).write.parquet(tables["activity"])
    activity_of(spark, month(1, 2017, 1)).write.parquet(tables["untouched"])
    before = sorted(os.listdir(tables["untouched"]))
    requests = spark.createDataFrame([(2,), (2,), (3,), (None,)], "loyalty_number bigint")
    receipts = {(r.loyalty_number, r.table_name): r.rows_erased for r in erase_members(spark, tables, requests, os.path.join(folder, "one")).collect()}
    assert receipts == {(2, "activity"): 12, (3, "activity"): 0, (2, "untouched"): 0, (3, "untouched"): 0}
    left = [r.loyalty_number for file in glob.glob(f"{folder}/activity/*.parquet") for r in spark.read.parquet(file).collect()]
    assert sorted(left, key=str) == [1] * 6 + [None] * 6
    assert sorted(os.listdir(tables["untouched"])) == before
    # Requests are stored once each, so that their size is known when the tables are searched.
    assert sorted(r.loyalty_number for r in spark.read.parquet(os.path.join(folder, "one", "_requests")).collect()) == [2, 3]
    again = erase_members(spark, tables, requests, os.path.join(folder, "two")).collect()
    assert sum(r.rows_erased for r in again) == 0


@pytest.mark.parametrize(("few", "join"), [(0, "ShuffledHashJoin"), (1_000, "BroadcastHashJoin")])
def test_tables_are_not_sorted_to_find_requested_members(spark, monkeypatch, few, join):
    monkeypatch.setattr(erasure, "FEW_REQUESTS", few)
    table, requests = activity_of(spark, month(1, 2017, 1)), spark.range(10).withColumnRenamed("id", "loyalty_number")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for kind in ("left_semi", "left_anti"):
            plan = table.join(erasure.searched_by_hash(requests), "loyalty_number", kind)._jdf.queryExecution().executedPlan().toString()
            assert join in plan and "Sort" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
