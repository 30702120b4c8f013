"""The published warehouse: tables by name, bucketed visits, and a profile of every column."""

from __future__ import annotations

import re

import pytest

from railyard.plans import warehouse
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd"])
def test_profile_equals_exact_counts(spark, scratch_dir, folder):
    for run in ("first", "second"):  # a rerun replaces every table
        profile = warehouse.warehouse_profile(spark, data_dir(folder), f"{scratch_dir}/{run}").collect()
    later = spark.newSession()
    for model in warehouse.WAREHOUSE_MODELS:
        table = warehouse.published(later, model)
        held = table.collect()
        mine = {r.column_name: r for r in profile if r.model == model}
        assert list(mine) == table.columns and {r.schema_name for r in mine.values()} == {warehouse.schema_of(model)}
        for column, r in mine.items():
            values = [x[column] for x in held if x[column] is not None]
            assert (r.rows, r.nulls) == (len(held), len(held) - len(values))
            assert abs(r.distinct_values - len(set(values))) <= max(2, 0.05 * len(set(values)))
