"""Every report with a reference SQL statement returns the same bag of rows as that statement."""

from __future__ import annotations

import pytest

from crease.plans.cricket import queries
from crease.plans.cricket.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_bag, duck_views, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    df = getattr(queries, name)(spark, path)
    con = duck_views(path)
    assert_same_bag(rows_of_spark(df), rows_of_duck(con, REFERENCE_SQL[name]), f"{name}@{folder}")
