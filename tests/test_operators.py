"""Laws of the building blocks, on small made-up rows."""

import json
import math

import pytest
from pyspark.sql import functions as F

from assetflow.functions.columns import epoch_ms, from_epoch_ms, gb_to_bytes
from assetflow.operators.ids import assign_ids, with_positions
from assetflow.operators.quantiles import approx_median
from assetflow.plans.lineage import ancestors, distinct_edges
from assetflow.plans.requests import repeated_values
from assetflow.session import spread


def test_assign_ids_do_not_depend_on_partitioning(spark):
    rows = [(k * 7 % 101,) for k in range(101)]
    base = spark.createDataFrame(rows, "seq long")
    first = {r.seq: r.new_id for r in assign_ids(base.repartition(7), [F.col("seq")], 50).collect()}
    second = {r.seq: r.new_id for r in assign_ids(base.coalesce(1), [F.col("seq")], 50).collect()}
    assert first == second
    assert sorted(first.values()) == list(range(51, 152))
    assert [first[s] for s in sorted(first)] == sorted(first.values())


def test_positions_follow_descending_order_with_nulls_first(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 7.0), (4, 5.0)], "id long, v double")
    got = with_positions(df, [F.col("v").desc_nulls_first(), F.col("id")], "pos").collect()
    assert {r.id: r.pos for r in got} == {2: 1, 3: 2, 1: 3, 4: 4}


def _closure_by_search(edges):
    parents = {}
    for c, p in edges:
        parents.setdefault(c, set()).add(p)
    out = {}
    for start in parents:
        frontier, depth, seen = {start}, 0, {}
        while frontier:
            depth += 1
            nxt = set()
            for node in frontier:
                for p in parents.get(node, ()):
                    if p not in seen:
                        seen[p] = depth
                        nxt.add(p)
            frontier = nxt
        for a, d in seen.items():
            out[(start, a)] = d
    return out


def test_lineage_closure_matches_search_with_cycle_and_nulls(spark):
    edges = [(1, 2), (2, 3), (3, 4), (1, 4), (5, 5), (6, 7), (7, 6), (8, 2), (8, 2)]
    raw = edges + [(None, 3), (9, None)]
    df = spark.createDataFrame(raw, "entity_id long, parent_id long")
    got = {(r.entity_id, r.ancestor_id): r.depth for r in ancestors(distinct_edges(df)).collect()}
    assert got == _closure_by_search(set(edges))
    assert got[(6, 6)] == 2 and got[(5, 5)] == 1 and got[(1, 4)] == 1


def test_repeated_values_sorted_and_distinct(spark):
    df = spark.createDataFrame([(["b", "a", None, "b", "c", "a", "a"],), ([],), ([None, None],)], "v array<string>")
    got = [r.d for r in df.select(repeated_values(F.col("v")).alias("d")).collect()]
    assert got == [["a", "b"], [], []]


@pytest.mark.parametrize("text,expected", [("1.5", 1610612736.0), ("10", 10737418240.0), ("1e3", None), ("-1", None), ("1,000", None), ("5\n", None), (None, None)])
def test_gb_to_bytes_keeps_fractions(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(gb_to_bytes("t").alias("b")).first().b
    assert got == expected


def test_epoch_ms_rounds_down_before_the_epoch(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'1969-12-31 23:59:59.9995' AS t, TIMESTAMP_NTZ'2024-01-01 00:00:00.1239' AS u")
    row = df.select(epoch_ms("t").alias("a"), epoch_ms("u").alias("b"), from_epoch_ms(epoch_ms("u")).alias("c")).first()
    assert row.a == -1 and row.b == 1704067200123
    assert str(row.c) == "2024-01-01 00:00:00.123000"


def test_json_documents_made_up_for_the_test(spark):
    from assetflow.functions.jsonfn import json_get

    docs = [json.dumps({"organization_id": "P1"}), '{"organization_id": null}', '{"x": 1}', '{"organization_id": 12.5}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    assert [r.j for r in df.select(json_get("doc", "organization_id").alias("j")).collect()] == ['"P1"', "null", None, "12.5"]


def _rank_ok(values, got, tol_frac=0.01):
    vals = sorted(values, key=lambda x: (math.isnan(x), x))
    n = len(vals)
    r = (n + 1) // 2
    tol = max(1, math.floor(n * tol_frac))
    ranks = [i + 1 for i, x in enumerate(vals) if (x == got) or (math.isnan(x) and math.isnan(got))]
    return any(abs(k - r) <= tol for k in ranks)


def test_approx_median_rank_bound_and_order_independence(spark):
    import random

    rng = random.Random(7)
    groups = {
        "wide": [rng.lognormvariate(20, 3) for _ in range(3000)],
        "ties": [5.0] * 500 + [7.0] * 501,
        "inf": [float("inf")] * 10 + [1.0, 2.0],
        "nan": [float("nan")] * 5 + [3.0],
        None: [rng.uniform(-1e300, 1e300) for _ in range(200)],
        "one": [42.0],
    }
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("empty", None)]
    a = spark.createDataFrame(rows, "k string, v double")
    b = spark.createDataFrame(list(reversed(rows)), "k string, v double").repartition(5)
    got_a = {r.k: r.median for r in approx_median(a, "k", "v").collect()}
    got_b = {r.k: r.median for r in approx_median(b, "k", "v").collect()}
    assert set(got_a) == set(groups) | {"empty"}
    assert got_a["empty"] is None
    for k, vs in groups.items():
        assert _rank_ok(vs, got_a[k]), k
        same = got_a[k] == got_b[k] or (math.isnan(got_a[k]) and math.isnan(got_b[k]))
        assert same, k


def test_spread_only_under_split_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(0, 1000, 1, 1)
    spread_one = spread(one)
    assert spread_one.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_one.collect()) == list(range(1000))
    many = spark.range(0, 1000, 1, cores + 2)
    assert spread(many) is many
