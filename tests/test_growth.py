"""A warehouse that grows by what earlier runs accepted."""

import pytest

from assetflow.plans.growth import accepted_storages, repeated_ingest, warehouse_after_runs
from assetflow.sources.tables import read_table
from tests import sequential_model as model
from tests.test_pipelines import _live, _rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_ingest_knows_the_first(spark, data_root, out_dir, folder):
    d = f"{data_root}/{folder}"
    got = {r.seq: r for r in repeated_ingest(spark, d, f"{out_dir}/twice").collect()}
    first = {}
    for r in sorted(_rows(f"{d}/storage_records.parquet"), key=lambda r: r["seq"]):
        first.setdefault(r["seq"], (r["seq"], r["doc"], r["excluded_name"]))
    warehouse = _rows(f"{d}/warehouse_storages.parquet")
    added = [r.asDict() for r in accepted_storages(spark, f"{out_dir}/twice/first").collect()]
    top = max(r["entity_id"] for r in warehouse)
    assert [r["entity_id"] for r in sorted(added, key=lambda r: r["entity_id"])] == list(range(top + 1, top + len(added) + 1))
    expected = model.ingest(list(first.values()), _live(warehouse + added), top + len(added))
    assert {s: (r.status, r.description, r.entity_id) for s, r in got.items()} == expected
    assert sum(r.first_status == "Success" for r in got.values()) == len(added) > 0


def test_warehouse_holds_old_and_accepted_storages(spark, data_root, out_dir):
    d = f"{data_root}/sf0.001"
    whole = warehouse_after_runs(spark, d, f"{out_dir}/grown")
    before = read_table(spark, d, "warehouse_storages")
    assert whole.schema == before.schema
    assert before.exceptAll(whole).count() == 0
    new = whole.exceptAll(before).collect()
    records = spark.read.parquet(f"{out_dir}/grown/ingest/outcomes").where("status = 'Success'").collect()
    children = spark.read.parquet(f"{out_dir}/grown/merge_split/entity").collect()
    assert {r.entity_id for r in new} == {r.entity_id for r in records} | {r.entity_id for r in children}
    assert len(new) == len(records) + len(children) == len({r.capture_id for r in new})
    assert all(not r.deleted and r.is_duplicate_of is None and r.entity_source == "Manual WEB Upload" for r in new)
