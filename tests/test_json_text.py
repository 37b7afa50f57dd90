"""Documents as clients write them: number forms, malformed text, settings; made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from assetflow.functions.jsonfn import allow_duplicate_keys, is_json_object, json_array_length, numbers_quoted
from assetflow.plans.ingest import validate_records
from assetflow.plans.merge_split import decide
from assetflow.plans.requests import child_rows
from assetflow.sources.schemas import SCHEMAS
from assetflow.sources.tables import read_table
from assetflow.streaming.continuous import add_storage_stream_job

BASE = '"organization_id": "P1", "identifier": "n%d", "capacity_gb": %s, "storage_type": "SAN"'
DOCUMENTS = [
    ("{" + BASE % (1, "5") + ', "mean_disk_latency": 0.0005}', "Success"),
    ("{" + BASE % (2, "5") + ', "peak_iops": 12345678.5}', "Success"),
    ("{" + BASE % (3, "12345678.5") + "}", "Success"),
    ("{" + BASE % (4, "1e3") + "}", "Failed"),
    ("{" + BASE % (5, "5") + ', "peak_iops": 1e3}', "Success"),
    ("{" + BASE % (6, "5") + ', "peak_iops": "1e3"}', "Failed"),
    ("{" + BASE % (7, "5") + "} and more", "Failed"),
    ("{" + (BASE % (8, "5")).replace('"', "'") + "}", "Failed"),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(i, doc, "") for i, (doc, _) in enumerate(DOCUMENTS)]
    return spark.createDataFrame(rows, "seq long, doc string, excluded_name string").withColumn("received_at", F.lit("2024-01-01").cast("timestamp"))


def test_documents_are_judged_as_written(spark, records):
    warehouse = spark.createDataFrame([], SCHEMAS["warehouse_storages"])
    found = {r.seq: r.status for r in validate_records(records, warehouse).collect()}
    assert [found[i] for i in range(len(DOCUMENTS))] == [status for _, status in DOCUMENTS]


def test_only_strict_json_counts(spark):
    allow_duplicate_keys(spark)
    texts = ['{"a": 1, "a": 2}', "{}", "{} x", "{'a': 1}", "[1, 2]", "[1, 2] x", "['a']", "[]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", is_json_object("t"), json_array_length("t"))
    assert [tuple(r)[1:] for r in rows.orderBy("i").collect()] == [
        (True, None), (True, None), (False, None), (False, None), (False, 2), (False, None), (False, None), (False, 0), (False, None), (False, None),
    ]


def test_stream_reads_a_table_stored_as_a_folder(spark, data_root, out_dir):
    source = f"{data_root}/sf0.001"
    for name in ("storage_records", "warehouse_storages"):
        read_table(spark, source, name).repartition(3).write.parquet(f"{out_dir}/{name}.parquet")
    outcomes = lambda folder: sorted(tuple(r) for r in add_storage_stream_job(spark, folder).select("seq", "status").collect())
    assert outcomes(out_dir) == outcomes(source) != []


def test_numbers_keep_their_written_form(spark):
    texts = {
        '{"a": 1.50, "b":[2.0, {"c" : -1e3}]}': '{"a": "1.50", "b":[2.0, {"c" : "-1e3"}]}',
        '{"a":":5,","b":"x\\":6"}': '{"a":":5,","b":"x\\":6"}',
        '{"a,":",:7","b":8}': '{"a,":",:7","b":"8"}',
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", numbers_quoted("t")).collect()
    assert {r[0]: r[1] for r in rows} == texts


def test_child_documents_are_judged_as_written(spark, out_dir):
    child = '{"organization_id": "P1", "identifier": %s, "capacity_gb": %s, "storage_type": "SAN", "peak_iops": %s}'
    cases = [
        (child % ("1.50", "12345678.5", "1e3"), "Success", "1.50"),
        (child % ('"b"', "1e3", "1"), "Failed", "b"),
        (child % ('"c"', "1", '"1e3"'), "Failed", "c"),
        (child % ('{"n": 1.5}', "1", "1"), "Success", '{"n":1.5}'),
    ]
    rows = [(i, "merge", [1, 2], f"[{doc}]", "") for i, (doc, _, _) in enumerate(cases)]
    requests = spark.createDataFrame(
        rows, "request_id long, storage_action string, parent_ids array<long>, child_array string, excluded_name string"
    ).withColumn("submitted_at", F.lit("2024-01-01").cast("timestamp"))
    requests.write.parquet(f"{out_dir}/storage_requests.parquet")
    names = {r.request_id: r.identifier for r in child_rows(spark, out_dir).collect()}
    outcomes, _ = decide(requests, spark.createDataFrame([], "organization_id string, identifier string"), ["request_id"])
    accepted = {r.request_id: r.accepted for r in outcomes.collect()}
    assert [("Success" if accepted[i] else "Failed", names[i]) for i in range(len(cases))] == [c[1:] for c in cases]
