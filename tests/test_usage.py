"""Usage report of an ingest run against a per-storage brute force over the accepted documents."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from assetflow.plans.ingest import add_storage
from assetflow.plans.usage import USAGE_COLUMNS, config_usage
from assetflow.sources.schemas import SCHEMAS
from tests import sequential_model as model

GB = 1073741824.0


def _expected(records, live, start_id):
    """Group the accepted documents one by one, as the report should."""
    outcomes = model.ingest(records, live, start_id)
    groups = {}
    for seq, doc, _ in records:
        if outcomes[seq][0] != "Success":
            continue
        d = model.parse(doc)
        g = groups.setdefault((d.get("storage_type"), d.get("media_type")), {"n": 0, "cap": [], "used": [], "m": {}})
        g["n"] += 1
        g["cap"].append(float(d["capacity_gb"]) * GB)
        if d.get("used_gb") is not None:
            g["used"].append(float(d["used_gb"]) * GB)
        for m in model.METRICS:
            if d.get(m) is not None:
                g["m"].setdefault(m, []).append(Decimal(d[m]))
    out = {}
    for key, g in groups.items():
        row = {"storages": g["n"], "capacity_bytes": sum(g["cap"]), "used_bytes": sum(g["used"]) if g["used"] else None}
        for m in ("iops", "throughput", "disk_latency"):
            means = g["m"].get(f"mean_{m}")
            peaks = g["m"].get(f"peak_{m}")
            row[f"mean_{m}"] = sum(means) / len(means) if means else None
            row[f"peak_{m}"] = max(peaks) if peaks else None
        out[key] = row
    return out


def _close(got, want):
    if want is None:
        return got is None
    return got is not None and abs(Decimal(str(got)) - Decimal(str(want))) <= Decimal("1e-6") * max(1, abs(Decimal(str(want))))


def _check(spark, records_df, warehouse_df, out_dir, expected):
    add_storage(records_df, warehouse_df, out_dir).count()
    got = config_usage(
        spark.read.parquet(f"{out_dir}/storage_configuration"), spark.read.parquet(f"{out_dir}/entity_storages")
    )
    assert got.columns == USAGE_COLUMNS
    rows = {(r.storage_type, r.media_type): r.asDict() for r in got.collect()}
    assert set(rows) == set(expected)
    for key, want in expected.items():
        for col, value in want.items():
            assert _close(rows[key][col], value), (key, col, rows[key][col], value)


def _doc(**fields):
    return json.dumps(fields)


def test_usage_of_made_up_documents(spark, out_dir):
    # Made-up documents: a group without metrics, NULL types, a failed and a repeated name.
    recs = [
        (1, _doc(organization_id="o1", identifier="a", capacity_gb="10", used_gb="4", storage_type="SAN",
                 media_type="SSD", mean_iops="100.5", peak_iops="300", mean_throughput=7)),
        (2, _doc(organization_id="o1", identifier="b", capacity_gb="2.5", storage_type="SAN",
                 media_type="SSD", mean_iops="50", peak_iops="900.25")),
        (3, _doc(organization_id="o1", identifier="c", capacity_gb="1")),
        (4, _doc(organization_id="o1", identifier="a", capacity_gb="99", storage_type="SAN", media_type="SSD")),
        (5, _doc(organization_id="o2", identifier="d", capacity_gb="x1", storage_type="NAS")),
        (6, _doc(organization_id="o2", identifier="e", capacity_gb="3", used_gb="1", storage_type="NAS",
                 mean_disk_latency="-0.5", peak_disk_latency="2")),
    ]
    records = [(seq, doc, "") for seq, doc in recs]
    warehouse = [(1, "o9", "z", False, None, 1, 1.0, None, None, None, None)]
    records_df = spark.createDataFrame(
        [(seq, doc, ex, None) for seq, doc, ex in records], SCHEMAS["storage_records"]
    )
    warehouse_df = spark.createDataFrame(warehouse, SCHEMAS["warehouse_storages"])
    expected = _expected(records, {("o9", "z")}, 1)
    assert expected[("SAN", "SSD")]["storages"] == 2 and (None, None) in expected
    _check(spark, records_df, warehouse_df, out_dir, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_usage_of_given_tables(spark, data_root, out_dir, folder):
    d = f"{data_root}/{folder}"
    rows = pq.read_table(f"{d}/storage_records.parquet").to_pylist()
    warehouse = pq.read_table(f"{d}/warehouse_storages.parquet").to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        first.setdefault(r["seq"], (r["seq"], r["doc"], r["excluded_name"]))
    live = {(r["organization_id"], r["identifier"]) for r in warehouse if not r["deleted"] and r["is_duplicate_of"] is None}
    expected = _expected(list(first.values()), live, max(r["entity_id"] for r in warehouse))
    _check(
        spark,
        spark.read.schema(SCHEMAS["storage_records"]).parquet(f"{d}/storage_records.parquet"),
        spark.read.schema(SCHEMAS["warehouse_storages"]).parquet(f"{d}/warehouse_storages.parquet"),
        out_dir,
        expected,
    )
