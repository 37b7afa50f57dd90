"""Per-document reports against a plain-Python reading of each document."""

import decimal
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from assetflow.plans import documents
from tests.sequential_model import DOMAINS, METRICS, _text

UNSIGNED = re.compile(r"[0-9]+(\.[0-9]+)?")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _docs(data_root, folder):
    rows = pq.read_table(f"{data_root}/{folder}/storage_records.parquet").to_pylist()
    out = {}
    for r in rows:
        out.setdefault(r["seq"], r["doc"])
    return out


def to_bytes(t):
    return float(t) * 1073741824.0 if t is not None and UNSIGNED.fullmatch(t) else None


def _obj(doc):
    try:
        d = json.loads(doc)
    except (ValueError, TypeError):
        return None
    return d if isinstance(d, dict) else None


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_records(spark, data_root, folder):
    docs = _docs(data_root, folder)
    got = {r.seq: r for r in documents.typed_records(spark, f"{data_root}/{folder}").collect()}
    expected = {s: d for s, d in ((s, _obj(doc)) for s, doc in docs.items()) if d is not None}
    assert set(got) == set(expected)
    for seq, d in expected.items():
        row = got[seq]
        t = {k: _text(v) for k, v in d.items()}
        for f in ["organization_id", "identifier", "capacity_gb", "used_gb", "LUN", "pool", "label", "description"]:
            assert getattr(row, f) == t.get(f), (seq, f)
        bad = []
        for f, labels in DOMAINS.items():
            want = t.get(f) if t.get(f) in labels else None
            assert getattr(row, f) == want, (seq, f)
            if t.get(f) is not None and want is None:
                bad.append(f)
        for f in METRICS:
            text = t.get(f)
            ok = text is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
            want = decimal.Decimal(text).quantize(decimal.Decimal("1e-9"), rounding=decimal.ROUND_HALF_UP) if ok else None
            assert getattr(row, f) == want, (seq, f)
            if text is not None and not ok:
                bad.append(f)
        assert row.invalid_fields == sorted(bad), seq


@pytest.mark.parametrize("folder", FOLDERS)
def test_numeric_flags_bytes_lengths_and_casts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    docs = {s: _obj(doc) for s, doc in _docs(data_root, folder).items()}
    flags = {r.seq: (r.capacity_ok, r.used_ok) for r in documents.numeric_text_flags(spark, d).collect()}
    sizes = {r.seq: (r.capacity_bytes, r.used_bytes) for r in documents.sizes_in_bytes(spark, d).collect()}
    lengths = {r.seq: r.n_chars for r in documents.description_lengths(spark, d).collect()}
    casts = {r.seq: (r.capacity_double, r.capacity_long) for r in documents.capacity_numbers(spark, d).collect()}
    assert set(flags) == set(docs)
    for seq, obj in docs.items():
        if obj is None:
            assert flags[seq] == (None, None) and seq not in sizes and seq not in lengths
            continue
        cap, used = _text(obj.get("capacity_gb")), _text(obj.get("used_gb"))
        cap_ok = None if cap is None else bool(UNSIGNED.fullmatch(cap))
        used_ok = True if used is None else bool(UNSIGNED.fullmatch(used))
        assert flags[seq] == (cap_ok, used_ok), seq
        assert sizes[seq] == (to_bytes(cap), to_bytes(used)), seq
        desc = _text(obj.get("description"))
        assert lengths[seq] == (None if desc is None else len(desc)), seq
        if cap is None:
            assert seq not in casts
        else:
            s = cap.strip()
            dbl = float(s) if NUMBER.fullmatch(s) else None
            lng = int(s) if re.fullmatch(r"[+-]?[0-9]+", s) and -(2**63) <= int(s) < 2**63 else None
            got_d, got_l = casts[seq]
            assert got_l == lng, seq
            assert (got_d is None and dbl is None) or math.isclose(got_d, dbl), seq


@pytest.mark.parametrize("folder", FOLDERS)
def test_ordinals_json_text_and_retired_label(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    docs = {s: _obj(doc) for s, doc in _docs(data_root, folder).items()}
    objs = {s: o for s, o in docs.items() if o is not None}
    ords = {r.seq: (r.storage_type_ord, r.media_type_ord) for r in documents.type_ordinals(spark, d).collect()}
    org = {r.seq: r.org_json for r in documents.organization_as_json(spark, d).collect()}
    tape = {r.seq for r in documents.retire_storage_type(spark, d).collect()}

    def ordinal(v, labels):
        return None if v is None else (labels.index(v) + 1 if v in labels else 0)

    assert set(ords) == set(org) == set(objs)
    for seq, o in objs.items():
        st, mt = _text(o.get("storage_type")), _text(o.get("media_type"))
        assert ords[seq] == (ordinal(st, DOMAINS["storage_type"]), ordinal(mt, DOMAINS["media_type"])), seq
        if "organization_id" not in o:
            assert org[seq] is None
        else:
            assert json.loads(org[seq]) == o["organization_id"], seq
    assert tape == {s for s, o in objs.items() if o.get("storage_type") == "Tape Backup"}


def test_new_entity_ids_are_consecutive_in_seq_order(spark, data_root):
    d = f"{data_root}/odd"
    seqs = sorted(_docs(data_root, "odd"))
    top = max(r["entity_id"] for r in pq.read_table(f"{d}/warehouse_storages.parquet").to_pylist())
    got = {r.seq: r.new_id for r in documents.new_entity_ids(spark, d).collect()}
    assert got == {s: top + i + 1 for i, s in enumerate(seqs)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_added_label_validates_its_documents(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    objs = {s: o for s, o in ((s, _obj(doc)) for s, doc in _docs(data_root, folder).items()) if o is not None}
    got = {(r.seq, r.storage_type, r.ordinal) for r in documents.add_storage_type(spark, d).collect()}
    assert got == {(s, "Tape Backup", 4) for s, o in objs.items() if o.get("storage_type") == "Tape Backup"}
