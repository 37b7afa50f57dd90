"""A plain-Python, one-record-at-a-time model of storage ingest and merge/split.

It follows the rules literally, in call order, keeping the set of taken names as it
goes, so it serves as the brute-force reference for the set-based Spark jobs.
"""

from __future__ import annotations

import json
import re

DOMAINS = {
    "storage_type": ["SAN", "NAS", "Object"],
    "media_type": ["HDD", "SSD", "Tape, Object"],
    "capacity_type": ["Raw", "Usable"],
    "raid_level": ["0", "1", "5", "6", "10"],
}
METRICS = ["mean_iops", "peak_iops", "mean_throughput", "peak_throughput", "mean_disk_latency", "peak_disk_latency"]
UNSIGNED = re.compile(r"[0-9]+(\.[0-9]+)?")
SIGNED = re.compile(r"-?[0-9]+(\.[0-9]+)?")


class Number(str):
    """A JSON number as it is written."""


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def parse(doc):
    """Dict of field texts, or None when the text is not a JSON object."""
    if doc is None:
        return None
    try:
        d = json.loads(doc, parse_int=Number, parse_float=Number)
    except ValueError:
        return None
    if not isinstance(d, dict):
        return None
    return {k: _text(v) for k, v in d.items()}


def local_rules(d):
    """(before, after): messages of rules 0-2 and 4-5, None when they pass."""
    if d is None:
        return "Invalid document", None
    bad = []
    for f, labels in DOMAINS.items():
        if d.get(f) is not None and d[f] not in labels:
            bad.append(f)
    for f in METRICS:
        if d.get(f) is not None and not isinstance(d[f], Number) and not SIGNED.fullmatch(d[f]):
            bad.append(f)
    if bad:
        return "Invalid value for " + sorted(bad)[0], None
    if d.get("identifier") is None or d.get("capacity_gb") is None:
        return "Mandatory fields not filled.", None
    if d.get("organization_id") is None:
        return "Organization id missing.", None
    if not UNSIGNED.fullmatch(d["capacity_gb"]):
        return None, "Capacity must numeric."
    if d.get("used_gb") is not None and not UNSIGNED.fullmatch(d["used_gb"]):
        return None, "Used must be numeric."
    return None, None


def child_message(d, excluded, taken):
    before, after = local_rules(d)
    if before:
        return before
    if d["identifier"] != excluded and (d["organization_id"], d["identifier"]) in taken:
        return "Identifier(s) already present in warehouse."
    return after


def ingest(records, live, start_id):
    """records: (seq, doc, excluded_name) in call order. Returns {seq: (status, desc, id)}."""
    taken = set(live)
    out = {}
    next_id = start_id
    for seq, doc, excluded in records:
        d = parse(doc)
        msg = child_message(d, excluded if excluded is not None else "", taken)
        if msg is None:
            next_id += 1
            taken.add((d["organization_id"], d["identifier"]))
            out[seq] = ("Success", None, next_id)
        else:
            out[seq] = ("Failed", msg, None)
    return out


def _elements(child_array):
    if child_array is None:
        return None
    try:
        v = json.loads(child_array, parse_int=Number, parse_float=Number)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def fail(desc, ident=None, err=None):
    return ("Failed", desc, ident, err, None)


def merge_split(requests, live, start_id):
    """requests: (request_id, action, parent_ids, child_array, excluded) in order.

    Returns {request_id: (status, description, identifier, child_error, entity_ids)}.
    """
    taken = set(live)
    out = {}
    next_id = start_id
    for rid, action, parents, child_array, excluded in requests:
        a = action if action is not None else ""
        excluded = excluded if excluded is not None else ""
        elems = _elements(child_array)
        n_par = len(parents) if parents is not None else 0
        if a not in ("merge", "split"):
            out[rid] = fail(f"{a} not allowed")
            continue
        if n_par == 0:
            out[rid] = fail(f"No parent(s) provided for {a}")
            continue
        if not elems:
            out[rid] = fail(f"No child(ren) information provided for {a}")
            continue
        if a == "merge" and n_par == 1:
            out[rid] = fail("More than 1 parents required for merge")
            continue
        if a == "split" and len(elems) == 1:
            out[rid] = fail("More than 1 children required for split")
            continue
        docs = [{k: _text(v) for k, v in e.items()} if isinstance(e, dict) else None for e in elems]
        names = [d.get("identifier") if d else None for d in docs]
        seen, dups = set(), set()
        for n in names:
            if n is None:
                continue
            if n in seen:
                dups.add(n)
            seen.add(n)
        if dups:
            out[rid] = fail("Duplicate identifier(s) in input", ",".join(sorted(dups)))
            continue
        first_org = docs[0].get("organization_id") if docs[0] else None
        present = sorted({n for n in names if n is not None and n != excluded and (first_org, n) in taken})
        if present:
            out[rid] = fail("Identifier(s) already present in warehouse", ",".join(present))
            continue
        error = None
        for d in docs:
            msg = child_message(d, excluded, taken)
            if msg:
                error = msg
                break
        if error:
            out[rid] = fail(f"Failure while {a}. Action reverted", None, error)
            continue
        ids = []
        for d in docs:
            next_id += 1
            ids.append(next_id)
            taken.add((d["organization_id"], d["identifier"]))
        out[rid] = ("Success", f"{a} completed successfully", None, None, ids)
    return out
