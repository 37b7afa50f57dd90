"""Continuous ingest: batch cuts and restarts do not change the result."""

import datetime as dt
import json
import os
import shutil
import tempfile

from assetflow.plans.merge_split import explode_children, judge_shape
from assetflow.session import materialize
from assetflow.sources.schemas import SCHEMAS
from assetflow.streaming.continuous import ingest_stream, merge_split_stream
from tests import sequential_model as model

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _record(seq, minute, org, name, cap="10", excluded=""):
    doc = json.dumps({"organization_id": org, "identifier": name, "capacity_gb": cap})
    return (seq, doc, excluded, T0 + dt.timedelta(minutes=minute))


# Made-up submissions: name clashes, a late row, a copy in a later file and a bad document.
FILES = [
    [_record(1, 0, "P1", "a"), _record(2, 1, "P1", "b"), _record(4, 2, "P1", "a")],
    [_record(3, 3, "P1", "c"), _record(5, 4, "P1", "b", excluded="b"), (6, "{broken", "", T0 + dt.timedelta(minutes=5))],
    [_record(7, 6, "P2", "a"), _record(2, 1, "P1", "b"), _record(8, 7, "P1", "c", cap="1,000")],
    [_record(9, 8, "P1", "d"), _record(10, 9, "P1", "d")],
]


def _expected():
    rows = sorted({r[0]: r for f in FILES for r in f}.values(), key=lambda r: (r[3], r[0]))
    return model.ingest([(r[0], r[1], r[2]) for r in rows], {("P1", "x")}, 100)


def _write_file(spark, folder, i, rows):
    staging = tempfile.mkdtemp(prefix="assetflow-test-stage-")
    spark.createDataFrame(rows, SCHEMAS["storage_records"]).coalesce(1).write.parquet(f"{staging}/p")
    part = next(f for f in os.listdir(f"{staging}/p") if f.endswith(".parquet"))
    shutil.copy(f"{staging}/p/{part}", f"{folder}/part{i}.parquet")


def _warehouse(spark):
    return spark.createDataFrame(
        [(100, "P1", "x", False, None, 50, 1.0, None, None, None, None)], SCHEMAS["warehouse_storages"]
    )


def test_stream_matches_model_across_batches_and_restart(spark):
    src = tempfile.mkdtemp(prefix="assetflow-test-src-")
    out = os.path.join(tempfile.mkdtemp(prefix="assetflow-test-out-"), "o")
    for i, rows in enumerate(FILES[:2]):
        _write_file(spark, src, i, rows)
    first = ingest_stream(spark, src, _warehouse(spark), out, file_glob="*.parquet", max_files_per_trigger=1)
    assert first.count() == 6
    for i, rows in enumerate(FILES[2:], start=2):
        _write_file(spark, src, i, rows)
    got = ingest_stream(spark, src, _warehouse(spark), out, file_glob="*.parquet", max_files_per_trigger=1)
    expected = _expected()
    rows = got.collect()
    assert len(rows) == len(expected) == 10
    for row in rows:
        assert (row.status, row.description, row.entity_id) == expected[row.seq], row.seq


def _request(rid, minute, action, parents, children, excluded=""):
    kids = json.dumps([{"organization_id": org, "identifier": name, "capacity_gb": cap} for org, name, cap in children])
    return (rid, action, parents, kids, excluded, T0 + dt.timedelta(minutes=minute))


# Made-up requests: a chain of name conflicts across files, a late row, a copy in a later
# file, a bad child that reverts its request and a rejected one that frees its name.
REQUEST_FILES = [
    [_request(1, 0, "merge", [100, 101], [("P1", "m", "5")]),
     _request(2, 1, "split", [100], [("P1", "m", "1"), ("P1", "n", "1")]),
     _request(4, 3, "split", [101], [("P1", "q", "1"), ("P1", "r", "x")])],
    [_request(3, 2, "merge", [100], [("P1", "k", "1")]),
     _request(5, 4, "split", [102], [("P1", "q", "1"), ("P1", "s", "2")]),
     _request(6, 5, "merge", [1, 2], [("P1", "x", "1")], excluded="x")],
    [_request(7, 6, "split", [9], [("P1", "s", "1"), ("P2", "s", "1")]),
     _request(2, 1, "split", [100], [("P1", "m", "1"), ("P1", "n", "1")]),
     _request(8, 7, "merge", [3, 4], [("P1", "r", "3")])],
]


def test_merge_split_stream_matches_model_across_batches_and_restart(spark):
    src = tempfile.mkdtemp(prefix="assetflow-test-src-")
    out = os.path.join(tempfile.mkdtemp(prefix="assetflow-test-out-"), "o")

    def write(i, rows):
        staging = tempfile.mkdtemp(prefix="assetflow-test-stage-")
        spark.createDataFrame(rows, SCHEMAS["storage_requests"]).coalesce(1).write.parquet(f"{staging}/p")
        part = next(f for f in os.listdir(f"{staging}/p") if f.endswith(".parquet"))
        shutil.copy(f"{staging}/p/{part}", f"{src}/part{i}.parquet")

    for i, rows in enumerate(REQUEST_FILES[:2]):
        write(i, rows)
    first = merge_split_stream(spark, src, _warehouse(spark), out, file_glob="*.parquet", max_files_per_trigger=1)
    assert first.count() == 6
    write(2, REQUEST_FILES[2])
    got = merge_split_stream(spark, src, _warehouse(spark), out, file_glob="*.parquet", max_files_per_trigger=1)

    reqs = sorted({r[0]: r for f in REQUEST_FILES for r in f}.values(), key=lambda r: (r[5], r[0]))
    expected = model.merge_split([r[:5] for r in reqs], {("P1", "x")}, 100)
    rows = got.collect()
    assert len(rows) == len(expected) == 8
    for row in rows:
        ids = list(row.entity_ids) if row.entity_ids is not None else None
        assert (row.status, row.description, row.identifier, row.child_error, ids) == expected[row.request_id], row.request_id
    edges = spark.read.parquet(f"{out}/storage_relationship").collect()
    want = {(e, p) for r in reqs if expected[r[0]][0] == "Success" for e in expected[r[0]][4] for p in set(r[2])}
    assert {(e.entity_id, e.parent_id) for e in edges} == want and len(edges) == len(want)


def test_child_documents_are_parsed_once_from_the_request(spark):
    requests = spark.createDataFrame([r for f in REQUEST_FILES for r in f], SCHEMAS["storage_requests"])
    judged = materialize(judge_shape(requests, ["request_id"]), "requests")
    children = explode_children(judged)
    plan = children._jdf.queryExecution().optimizedPlan().toString()
    assert "parse_json" not in plan.lower() and "parsejson" not in plan.lower()
    assert {(r.request_id, r.identifier) for r in children.collect() if r.request_id in (1, 5)} == {(1, "m"), (5, "q"), (5, "s")}
