"""Merged and retained accounts and the balance of requests, against plain Python."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from assetflow.plans.account_upkeep import merge_duplicates, merge_duplicates_job, retain_accounts
from assetflow.plans.balance import merge_split_balance


def _rows(d, t):
    return pq.read_table(f"{d}/{t}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_accounts(spark, data_root, out_dir, folder):
    d = f"{data_root}/{folder}"
    groups = defaultdict(list)
    for u in _rows(d, "user_accounts"):
        groups[u["email"], u["organization_id"], None if u["organization_id"] else u["id"]].append(u)
    groups = [sorted(g, key=lambda u: u["id"]) for g in groups.values()]
    survivor = {u["id"]: g[0]["id"] for g in groups for u in g}
    new = lambda i: survivor.get(i, i)
    roles, keys, settings = defaultdict(set), Counter(new(k["user_id"]) for k in _rows(d, "api_keys")), defaultdict(set)
    for m in _rows(d, "role_members"):
        roles[new(m["user_id"])].add(m["role_id"])
    for s in _rows(d, "resource_settings"):
        if s["resource_type"] == "USER":
            settings[new(s["resource_id"])].add(s["setting_group"])
    expected = [
        (g[0]["id"], g[0]["email"], g[0]["organization_id"], new(g[0]["invited_by_id"]), [u["id"] for u in g[1:]],
         len(roles[g[0]["id"]]), keys[g[0]["id"]], len(settings[g[0]["id"]])) for g in groups
    ]
    found = [tuple(r) for r in merge_duplicates_job(spark, d, f"{out_dir}/a").collect()]
    assert sorted(found) == sorted(expected) and any(r[4] for r in found)
    tables = [spark.read.parquet(f"{out_dir}/a/{t}") for t in ("user_accounts", "role_members", "api_keys", "resource_settings")]
    assert [t.count() for t in tables[1:]] == [len(_rows(d, t)) for t in ("role_members", "api_keys", "resource_settings")]
    again = merge_duplicates(*tables, f"{out_dir}/b").collect()
    assert not any(r.absorbed for r in again) and len(again) == len(found)
    others = lambda rows: Counter((s["id"], s["resource_id"]) for s in rows if s["resource_type"] != "USER")
    assert others(r.asDict() for r in tables[3].collect()) == others(_rows(d, "resource_settings"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_balance_of_requests(spark, data_root, out_dir, folder):
    d = f"{data_root}/{folder}"
    found = {r.request_id: tuple(r)[1:] for r in merge_split_balance(spark, d, out_dir).collect()}
    outcomes = {r.request_id: r.entity_ids for r in spark.read.parquet(f"{out_dir}/outcomes").collect() if r.status == "Success"}
    created = {r.entity_id: r.disk_size_capacity_bytes for r in spark.read.parquet(f"{out_dir}/entity_storages").collect()}
    stored = {r["entity_id"]: r["disk_size_capacity_bytes"] for r in _rows(d, "warehouse_storages")}
    requests = {r["request_id"]: r for r in _rows(d, "storage_requests") if r["request_id"] in outcomes}
    parents = {i: {p for p in r["parent_ids"] if p is not None} for i, r in requests.items()}
    uses = Counter(p for ids in parents.values() for p in ids)
    size = lambda x: 0.0 if x is None or math.isnan(x) else x
    assert found.keys() == outcomes.keys() and found
    for i, (action, missing, reused, parent_bytes, children, child_bytes) in found.items():
        known = parents[i] & stored.keys()
        assert (action, missing, reused) == (requests[i]["storage_action"], len(parents[i] - known), sum(uses[p] > 1 for p in known))
        assert (parent_bytes, child_bytes) == pytest.approx((sum(size(stored[p]) for p in known), sum(size(created[c]) for c in outcomes[i])))
        assert children == len(outcomes[i])
