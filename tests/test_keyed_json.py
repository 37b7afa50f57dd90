"""Large JSON objects and the snapshots kept in them; all values are made up for the tests."""

import json
import random

import pytest
from assetflow.sources.keyed_json import read_keyed_json, read_pieces


@pytest.fixture()
def small_splits(spark):
    changed = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def value(draw, depth):
    kind = draw.randrange(7)
    if depth == 0 or kind < 3:
        return draw.choice(["a}b", '{"', "\\", '\\"}', 'é"}{', 5, 1.5, None, True, "", "\n}\t"])
    if kind < 5:
        return {draw.choice(["x", "y}", '"{', "\\"]): value(draw, depth - 1) for _ in range(draw.randrange(4))}
    return [value(draw, depth - 1) for _ in range(draw.randrange(3))]


def test_one_object_in_any_layout(spark, out_dir, small_splits):
    draw = random.Random(1)
    entries = {str(i): {"v": value(draw, 3), "w": value(draw, 2)} if i % 9 else {} for i in range(300)}
    entries |= {"long": {"t": "}" * 9000 + '"'}, 'é"': {"z": 1}}
    others = {"a": 1, "b": [1, 2], **entries, "c": "} x", "d": None}
    layouts = {
        "one-line": json.dumps(others), "indented": " \n" + json.dumps(others, indent=2, ensure_ascii=False) + "\n\n",
        "per-line": "\n".join(json.dumps({k: v}) for k, v in entries.items()),
    }
    for name, text in layouts.items():
        path = f"{out_dir}/{name}.json"
        with open(path, "w") as file:
            file.write(text)
        rows = read_keyed_json(spark, path).collect()
        assert len(rows) == len(entries) and {r.key: json.loads(r.body) for r in rows} == entries
        assert read_pieces(spark, path).select("split").distinct().count() > 5
    with open(f"{out_dir}/empty.json", "w") as file:
        file.write("{}\n")
    assert read_keyed_json(spark, f"{out_dir}/empty.json").count() == 0
