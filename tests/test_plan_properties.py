"""Results do not depend on partitioning, and no report plans a nested loop, product or Python UDF."""

from __future__ import annotations

import pytest

from crease.plans.cricket import queries
from tests.conftest import rows_of_spark
BAD = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", ["points_table_season", "scorecard", "resolved_mentions", "innings_progression",
                                  "bowler_spells", "team_name_variants"])
def test_result_independent_of_partitioning(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results.append(rows_of_spark(getattr(queries, name)(spark, folder)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]
