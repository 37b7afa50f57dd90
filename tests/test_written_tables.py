"""What jobs write, row by row, against plain Python over the same tables."""

import datetime as dt
import json
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from assetflow.operators import tables
from assetflow.plans.ingest import add_storage
from assetflow.plans.sales import add_customers
from assetflow.sources.clone import clone_tables
from assetflow.sources.schemas import DATASET_TABLES
from assetflow.sources.tables import read_table
from tests import sequential_model as model

EPOCH = dt.datetime(1970, 1, 1)
RUN = dt.datetime(2026, 7, 1, 12)


def _rows(d, t):
    return pq.read_table(f"{d}/{t}.parquet").to_pylist()


def _count(rows):
    """A multiset of rows, whatever the order of their fields."""
    return Counter(json.dumps(r, sort_keys=True, default=str) for r in rows)


def _written(spark, path):
    return _count(r.asDict(recursive=True) for r in spark.read.parquet(path).collect())


def _json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _millis(value):
    return None if value is None else (value - EPOCH) // dt.timedelta(milliseconds=1)


def test_storage_tables_of_accepted_records(spark, data_root, out_dir):
    d = f"{data_root}/odd"
    outcomes = add_storage(read_table(spark, d, "storage_records"), read_table(spark, d, "warehouse_storages"), f"{out_dir}/a", RUN)
    ids = {r.seq: r.entity_id for r in outcomes.collect() if r.entity_id}
    docs = {ids[r["seq"]]: model.parse(r["doc"]) for r in _rows(d, "storage_records") if r["seq"] in ids}
    expected = {name: [] for name in ("captures", "entity", "entity_storages", "storages_lun_detail", "storage_configuration")}
    captures = {r.entity_id: r.capture_id for r in spark.read.parquet(f"{out_dir}/a/entity").collect()}
    last = max(r["capture_id"] for r in _rows(d, "warehouse_storages"))
    assert sorted(captures.values()) == list(range(last + 1, last + 1 + len(docs)))
    size = lambda gb: None if gb is None else float(gb) * 2**30
    for i, doc in docs.items():
        get, source = doc.get, "WEB MANUAL IMPORT"
        expected["captures"].append({
            "capture_id": captures[i], "organization_id": get("organization_id"), "capture_time": RUN, "capture_source": source, "capture_comments": source,
        })
        expected["entity"].append({
            "entity_id": i, "organization_id": get("organization_id"), "capture_id": captures[i], "entity_name": get("identifier"),
            "description": get("description"), "entity_type": "STORAGE", "entity_parent_type": "STORAGE_FOLDER", "vc_entity_id": "-1",
            "vc_entity_pid": "-1", "vcenter_name": "", "deleted": False, "is_dummy": False, "entity_source": "Manual WEB Upload",
        })
        expected["entity_storages"].append({
            "entity_id": i, "disk_size_capacity_bytes": size(get("capacity_gb")), "disk_size_provisioned_bytes": 0.0,
            "disk_size_used_bytes": size(get("used_gb")), "dns_name": get("dns_name"),
        })
        expected["storages_lun_detail"].append({"entity_id": i, "LUN": get("LUN"), "date": RUN, "pool": get("pool"), "label": get("label")})
        metric = lambda name, unit: {"mean_value": get(f"mean_{name}"), "acceptability": None, "peak_value": get(f"peak_{name}"), "unit": unit}
        usage = {"iops": metric("iops", "ps"), "throughput": metric("throughput", "ms"), "disk_latency": metric("disk_latency", "bps")}
        usage["access_frequency"] = {"acceptability": get("access_frequency")}
        columns = ["media_type", "storage_type", "file_system", "used_for", "raid_level", "capacity_type"]
        expected["storage_configuration"].append({"entity_id": i} | {c: get(c) for c in columns} | {"usage_values": usage})

    def plain(x):
        """Metrics as numbers, since only their values count."""
        if isinstance(x, dict):
            return {k: float(v) if k.endswith("_value") and v is not None else plain(v) for k, v in x.items()}
        return x

    for name, rows in expected.items():
        found = [r.asDict() for r in spark.read.parquet(f"{out_dir}/a/{name}").collect()]
        if name == "storage_configuration":
            found = [r | {"usage_values": json.loads(r["usage_values"])} for r in found]
        assert _count(map(plain, found)) == _count(map(plain, rows)), name


def test_clones_hold_the_same_rows(spark, data_root, out_dir):
    d = f"{data_root}/odd"
    counts = {r.table_name: r.row_count for r in clone_tables(spark, d, out_dir).collect()}
    for name in DATASET_TABLES:
        source, copy = (f"(SELECT * FROM read_parquet('{p}'))" for p in (f"{d}/{name}.parquet", f"{out_dir}/{name}.parquet/*.parquet"))
        assert counts[name] == duckdb.sql(f"SELECT count(*) FROM {source}").fetchall()[0][0] > 0
        assert duckdb.sql(f"({source} EXCEPT ALL {copy}) UNION ALL ({copy} EXCEPT ALL {source})").fetchall() == [], name


def test_added_customers_are_in_the_table(spark, out_dir):
    people = spark.createDataFrame([(4, "Ann", "Lee"), (9, "Bo", None)], "id long, first_name string, last_name string")
    names = [(1, "", "x"), (2, " ", "y"), (3, "Cy", None), (4, "Di", "z"), (5, None, None)]
    results = add_customers(spark.createDataFrame(names, "seq long, f_name string, l_name string"), people, out_dir).collect()
    assert {r.seq: r.new_id for r in results} == {1: None, 2: 10, 3: None, 4: 11, 5: None}
    table = sorted(tuple(r) for r in spark.read.parquet(f"{out_dir}/customers").collect())
    assert table == [(4, "Ann", "Lee"), (9, "Bo", None), (10, " ", "y"), (11, "Di", "z")]


def test_tables_keep_their_declared_constraints(spark, out_dir):
    ddl = "id BIGINT, name VARCHAR(3) NOT NULL, grade INT"
    for run in ("first", "second"):  # the second run replaces the table of the first
        tables.create_table(spark, "declared", ddl, f"{out_dir}/{run}")
        assert spark.table("declared").count() == 0
        tables.insert_rows(spark, "declared", spark.createDataFrame([("abc", 1, "x"), ("abc", 1, "x")], "name string, id long, other string"))
    assert spark.read.parquet(f"{out_dir}/second").collect() == [(1, "abc", None)] * 2
    for name in (None, "abcd"):
        with pytest.raises(PySparkException):
            tables.insert_rows(spark, "declared", spark.createDataFrame([(name, 2)], "name string, id long"))
    assert spark.table("declared").count() == 2
    assert tables.required_columns(spark, "declared") == ["name"]
    spark.sql("DROP TABLE declared")
