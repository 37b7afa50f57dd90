"""Per-request reports against a plain-Python reading of each child array."""

import json

import pyarrow.parquet as pq
import pytest

from assetflow.plans import requests
from tests.sequential_model import _text

FOLDERS = ["sf0.001", "odd"]


def _requests(data_root, folder):
    return pq.read_table(f"{data_root}/{folder}/storage_requests.parquet").to_pylist()


def _array(text):
    try:
        v = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def _name(e, key="identifier"):
    return _text(e.get(key)) if isinstance(e, dict) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_child_array_reports(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    reqs = _requests(data_root, folder)
    counts = {r.request_id: r.n_children for r in requests.child_counts(spark, d).collect()}
    names = {r.request_id: r.names for r in requests.ordered_child_names(spark, d).collect()}
    dups = {r.request_id: r.dup_names for r in requests.duplicate_child_names(spark, d).collect()}
    firsts = {r.request_id: (r.first_org, r.first_identifier) for r in requests.first_child_fields(spark, d).collect()}
    elems = {(r.request_id, r.pos): r.elem for r in requests.child_elements(spark, d).collect()}
    kids = {(r.request_id, r.pos): (r.identifier, r.organization_id) for r in requests.child_rows(spark, d).collect()}
    zipped = {(r.request_id, r.pos): (r.identifier, r.parent_id) for r in requests.children_beside_parents(spark, d).collect()}
    parents = {r.request_id: r.n_parents for r in requests.parent_counts(spark, d).collect()}
    want_elems, want_kids, want_zip = {}, {}, {}
    for r in reqs:
        rid, arr, par = r["request_id"], _array(r["child_array"]), r["parent_ids"]
        assert parents[rid] == (None if par is None else len(par))
        assert counts[rid] == (None if arr is None else len(arr)), rid
        if arr is None:
            assert rid not in names and rid not in dups and rid not in firsts
            continue
        ids = [_name(e) for e in arr]
        assert names[rid] == ids, rid
        seen = [x for x in ids if x is not None]
        repeated = sorted({x for x in seen if seen.count(x) > 1})
        assert dups[rid] == (",".join(repeated) if repeated else None), rid
        if arr:
            assert firsts[rid] == (_name(arr[0], "organization_id"), _name(arr[0])), rid
        else:
            assert rid not in firsts
        for pos, e in enumerate(arr):
            want_elems[(rid, pos)] = e
            if isinstance(e, dict):
                want_kids[(rid, pos)] = (_name(e), _name(e, "organization_id"))
        if par is not None:
            for pos in range(max(len(arr), len(par))):
                want_zip[(rid, pos)] = (ids[pos] if pos < len(ids) else None, par[pos] if pos < len(par) else None)
    assert set(elems) == set(want_elems)
    for k, e in want_elems.items():
        assert json.loads(elems[k]) == e, k
    assert kids == want_kids
    assert zipped == want_zip


@pytest.mark.parametrize("folder", FOLDERS)
def test_messages_and_orphans(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    reqs = _requests(data_root, folder)
    known = {r["entity_id"] for r in pq.read_table(f"{d}/warehouse_storages.parquet").to_pylist()}
    msgs = {r.request_id: r.message for r in requests.merge_rule_messages(spark, d).collect()}
    orphans = {(r.request_id, r.parent_id) for r in requests.orphan_parents(spark, d).collect()}
    want = set()
    for r in reqs:
        par, a = r["parent_ids"], r["storage_action"]
        n = "" if par is None else str(len(par))
        assert msgs[r["request_id"]] == f"More than {n} parents required for {a or ''}"
        for p in par or []:
            if p is not None and p not in known:
                want.add((r["request_id"], p))
    assert orphans == want
