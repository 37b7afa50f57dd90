"""Storage ingest and merge/split against the one-at-a-time model."""

import json
import random

import pyarrow.parquet as pq
import pytest

from assetflow.plans import merge_split as merge_split_module
from assetflow.plans.ingest import add_storage, validate_records
from assetflow.plans.merge_split import merge_split
from assetflow.session import materialize
from assetflow.sources.schemas import SCHEMAS
from tests import sequential_model as model


def _live(warehouse_rows):
    return {(r["organization_id"], r["identifier"]) for r in warehouse_rows if not r["deleted"] and r["is_duplicate_of"] is None}


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_add_storage_matches_model(spark, data_root, out_dir, folder):
    d = f"{data_root}/{folder}"
    records = _rows(f"{d}/storage_records.parquet")
    warehouse = _rows(f"{d}/warehouse_storages.parquet")
    first = {}
    for r in sorted(records, key=lambda r: r["seq"]):
        first.setdefault(r["seq"], (r["seq"], r["doc"], r["excluded_name"]))
    expected = model.ingest(list(first.values()), _live(warehouse), max(r["entity_id"] for r in warehouse))
    got = add_storage(
        spark.read.schema(SCHEMAS["storage_records"]).parquet(f"{d}/storage_records.parquet"),
        spark.read.schema(SCHEMAS["warehouse_storages"]).parquet(f"{d}/warehouse_storages.parquet"),
        out_dir,
    ).collect()
    assert len(got) == len(expected)
    for row in got:
        assert (row.status, row.description, row.entity_id) == expected[row.seq], row.seq


def _requests(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["storage_requests"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_split_matches_model(spark, data_root, out_dir, folder):
    d = f"{data_root}/{folder}"
    reqs = sorted(_rows(f"{d}/storage_requests.parquet"), key=lambda r: r["request_id"])
    warehouse = _rows(f"{d}/warehouse_storages.parquet")
    expected = model.merge_split(
        [(r["request_id"], r["storage_action"], r["parent_ids"], r["child_array"], r["excluded_name"]) for r in reqs],
        _live(warehouse),
        max(r["entity_id"] for r in warehouse),
    )
    got = merge_split(
        spark.read.schema(SCHEMAS["storage_requests"]).parquet(f"{d}/storage_requests.parquet"),
        spark.read.schema(SCHEMAS["warehouse_storages"]).parquet(f"{d}/warehouse_storages.parquet"),
        out_dir,
    ).collect()
    assert len(got) == len(expected)
    for row in got:
        have = (row.status, row.description, row.identifier, row.child_error, row.entity_ids)
        assert have == expected[row.request_id], row.request_id


def _doc(org, name, cap="100", **extra):
    d = {"organization_id": org, "identifier": name, "capacity_gb": cap}
    d.update(extra)
    return json.dumps(d)


def test_merge_split_conflict_chain(spark, out_dir):
    """A chain of requests each sharing a name with the next: acceptance alternates."""
    warehouse = spark.createDataFrame([], SCHEMAS["warehouse_storages"])
    rows = []
    for i in range(1, 8):
        children = [_doc("P1", f"n{i}"), _doc("P1", f"n{i + 1}")]
        rows.append((i, "split", [100], json.dumps([json.loads(c) for c in children]), "", None))
    got = {r.request_id: r for r in merge_split(_requests(spark, rows), warehouse, out_dir).collect()}
    expected = model.merge_split([(r[0], r[1], r[2], r[3], r[4]) for r in rows], set(), 0)
    for rid, row in got.items():
        assert (row.status, row.description, row.identifier, row.child_error, row.entity_ids) == expected[rid]
    assert [got[i].status for i in range(1, 8)] == ["Success", "Failed"] * 3 + ["Success"]


def _same_as_model(spark, rows, out_dir):
    got = merge_split(_requests(spark, rows), spark.createDataFrame([], SCHEMAS["warehouse_storages"]), out_dir).collect()
    expected = model.merge_split([r[:5] for r in rows], set(), 0)
    assert {r.request_id: (r.status, r.description, r.identifier, r.child_error, r.entity_ids) for r in got} == expected
    return got


def test_a_long_chain_takes_few_rounds(spark, out_dir, monkeypatch):
    steps = []
    monkeypatch.setattr(merge_split_module, "materialize", lambda df, name: steps.append(name) or materialize(df, name))
    child = lambda name: json.loads(_doc("P1", name))
    rows = [(i, "split", [100], json.dumps([child(f"n{i}"), child(f"n{i + 1}")]), "", None) for i in range(1, 1001)]
    got = _same_as_model(spark, rows, out_dir)
    assert sum(r.status == "Success" for r in got) == 500
    assert steps.count("requests-chains") <= 11 and steps.count("requests-state") == 2


def test_requests_that_share_many_names(spark, out_dir):
    draw, rows = random.Random(4), []
    for i in range(1, 161):
        names = draw.sample(range(70), draw.choice([2, 2, 3]))
        children = [json.loads(_doc(draw.choice(["P1", "P1", "P2"]), f"n{n}")) for n in names]
        rows.append((i, "split", [100], json.dumps(children), f"n{names[0]}" if i % 7 == 0 else "", None))
    _same_as_model(spark, rows, out_dir)


def test_merge_split_excluded_name_and_odd_children(spark, out_dir):
    warehouse = spark.createDataFrame(
        [(1, "P1", "taken", False, None, 1, 1.0, None, None, None, None)], SCHEMAS["warehouse_storages"]
    )
    rows = [
        # the excluded name may be reused
        (1, "split", [1], json.dumps([json.loads(_doc("P1", "taken")), json.loads(_doc("P1", "b"))]), "taken", None),
        # a non-object child fails the document rules
        (2, "split", [1], json.dumps([json.loads(_doc("P1", "c")), 5]), "", None),
        # live in the first child's organization
        (3, "merge", [1, 2], json.dumps([json.loads(_doc("P1", "taken"))]), None, None),
        (4, None, [1], "[]", None, None),
        (5, "merge", [], "[{}]", None, None),
        (6, "split", [1], "{}", None, None),
        (7, "split", [1], json.dumps([json.loads(_doc("P1", "d", cap="1e3")), json.loads(_doc("P1", "e"))]), None, None),
    ]
    got = {r.request_id: r for r in merge_split(_requests(spark, rows), warehouse, out_dir).collect()}
    expected = model.merge_split([(r[0], r[1], r[2], r[3], r[4]) for r in rows], {("P1", "taken")}, 1)
    for rid, row in got.items():
        assert (row.status, row.description, row.identifier, row.child_error, row.entity_ids) == expected[rid], rid
    assert got[1].status == "Success" and got[2].child_error == "Invalid document"
    edges = spark.read.parquet(f"{out_dir}/storage_relationship").collect()
    assert sorted((e.entity_id, e.parent_id) for e in edges) == [(2, 1), (3, 1)]


def test_add_storage_hot_name(spark, out_dir):
    """A third of the records share one name, with exempt, invalid and late copies."""
    # Made-up submissions; seq order is call order.
    rows = []
    for seq in range(1, 301):
        if seq % 3 == 0:
            cap = "n/a" if seq % 9 == 0 else "10"
            excluded = "hot" if seq % 27 == 0 else ("" if seq % 2 else None)
            rows.append((seq, _doc("P1", "hot", cap=cap), excluded, None))
        else:
            rows.append((seq, _doc("P1" if seq % 2 else "P2", f"n{seq % 40}"), "", None))
    rows.append((3, _doc("P1", "hot"), "", None))  # an exact copy of seq 3 would differ; keep one per seq
    rows = list({r[0]: r for r in rows}.values())
    records = spark.createDataFrame(rows, SCHEMAS["storage_records"])
    warehouse = spark.createDataFrame(
        [(5, "P2", "n7", False, None, 9, 1.0, None, None, None, None)], SCHEMAS["warehouse_storages"]
    )
    got = {r.seq: (r.status, r.description, r.entity_id) for r in add_storage(records, warehouse, out_dir).collect()}
    expected = model.ingest(sorted((r[0], r[1], r[2]) for r in rows), {("P2", "n7")}, 5)
    assert got == expected
    assert sum(1 for v in got.values() if v[0] == "Success") == len({v[2] for v in got.values() if v[2]})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validate_records_matches_model(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    records = _rows(f"{d}/storage_records.parquet")
    warehouse = _rows(f"{d}/warehouse_storages.parquet")
    first = {}
    for r in sorted(records, key=lambda r: r["seq"]):
        first.setdefault(r["seq"], (r["seq"], r["doc"], r["excluded_name"]))
    expected = model.ingest(list(first.values()), _live(warehouse), max(r["entity_id"] for r in warehouse))
    got = validate_records(
        spark.read.schema(SCHEMAS["storage_records"]).parquet(f"{d}/storage_records.parquet"),
        spark.read.schema(SCHEMAS["warehouse_storages"]).parquet(f"{d}/warehouse_storages.parquet"),
    )
    assert got.columns == ["seq", "status", "description"]
    rows = got.collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.status, row.description) == expected[row.seq][:2], row.seq


def test_merge_split_zip_pairing(spark, out_dir):
    """Side-by-side edges: the i-th child with the i-th listed parent, NULL-padded."""
    warehouse = spark.createDataFrame(
        [(10, "P1", "w", False, None, 4, 1.0, None, None, None, None)], SCHEMAS["warehouse_storages"]
    )
    rows = [
        (1, "merge", [7, 8, 9], json.dumps([json.loads(_doc("P1", "m"))]), "", None),
        (2, "split", [7], json.dumps([json.loads(_doc("P1", f"s{i}")) for i in range(3)]), "", None),
        (3, "merge", [5, 5], json.dumps([json.loads(_doc("P1", "r"))]), "", None),
        (4, "merge", [1, 2], json.dumps([json.loads(_doc("P1", "w"))]), "", None),
    ]
    got = {r.request_id: r for r in merge_split(_requests(spark, rows), warehouse, out_dir, pairing="zip").collect()}
    assert [got[i].entity_ids for i in range(1, 4)] == [[11], [12, 13, 14], [15]] and got[4].status == "Failed"
    edges = sorted(
        ((e.entity_id, e.parent_id) for e in spark.read.parquet(f"{out_dir}/storage_relationship").collect()),
        key=lambda e: (e[0] is None, e[0] or 0, e[1] is None, e[1] or 0),
    )
    assert edges == [(11, 7), (12, 7), (13, None), (14, None), (15, 5), (None, 5), (None, 8), (None, 9)]
