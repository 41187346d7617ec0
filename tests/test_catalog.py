"""Every catalog query runs on the smallest tables and returns its columns."""

from __future__ import annotations

import inspect

import pytest

from loyalty_lens import catalog

QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if fn.__module__ == catalog.__name__ and not name.startswith("_")
)

# Queries that may legitimately return no rows on the smallest tables.
MAY_BE_EMPTY = {"heavy_hitter_accounts", "sample_members_by_province", "activity_anomalies", "member_tier_migration", "flying_level_changes"}


@pytest.mark.parametrize("name", QUERIES)
def test_catalog_query_runs(spark, sf_small, name):
    df = getattr(catalog, name)(spark, sf_small)
    rows = df.collect()
    assert df.columns
    if name not in MAY_BE_EMPTY:
        assert rows, name
