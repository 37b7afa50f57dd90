"""Upkeep of the warehouse, against plain SQL and small made-up lineages."""

import pytest

from assetflow.plans import repair
from tests.oracle_compare import duckdb_rows, same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [(repair.mark_duplicates, repair.MARK_DUPLICATES_SQL), (repair.net_capacity, repair.NET_CAPACITY_SQL)])
def test_matches_sql(spark, data_root, folder, query, sql):
    d = f"{data_root}/{folder}"
    ok, why = same_rows(query(spark, d).collect(), duckdb_rows(d, sql))
    assert ok, why


def test_superseded_storages(spark):
    live = spark.createDataFrame([(i,) for i in (1, 2, 5, 6, 7, 9)], "entity_id long")
    edges = [
        (2, 3), (3, 4), (4, 1),  # 1 is replaced by 2 through two storages that are gone
        (5, 6), (6, 5),  # live storages in one cycle replace each other
        (7, 8), (8, 7),  # 7 only leads back to itself
        (9, 9), (10, 9),  # 9 has no live storage below but itself
    ]
    found = repair.superseded(live, spark.createDataFrame(edges, "entity_id long, parent_id long"))
    assert sorted(r.entity_id for r in found.collect()) == [1, 5, 6]
