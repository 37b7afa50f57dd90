"""Label lists in declared order, compared with plain Python."""

from collections import defaultdict

import duckdb
import pytest

from assetflow.functions.enums import enum_range
from assetflow.plans import domains


def lists(rows):
    """The labels of each database and domain, each at its first place."""
    found = defaultdict(list)
    for _, _, database, domain, label in sorted((r[4], r[0], r[1], r[2], r[3]) for r in rows):
        if label not in found[database, domain]:
            found[database, domain].append(label)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_and_distinct_lists(spark, data_root, folder):
    rows = duckdb.sql(f"SELECT id, database_id, domain, label, sort_order FROM '{data_root}/{folder}/enum_labels.parquet'").fetchall()
    declared = lists(rows)
    expected = {d: [declared.get((d, name)) for name in domains.DOMAINS] for d in {r[1] for r in rows}}
    found = domains.domain_ranges(spark, f"{data_root}/{folder}").collect()
    assert len(found) == len(expected) and {r[0]: list(r[1:]) for r in found} == expected
    united = [r.storage for r in domains.distinct_type_lists(spark, f"{data_root}/{folder}").collect()]
    types = {tuple(v) for (_, name), v in declared.items() if name in domains.DOMAINS[:2]}
    assert len(united) == len(types) and {tuple(x) for x in united} == types


def test_repeated_labels_and_missing_domains(spark):
    labels = spark.createDataFrame([("a", "x", 2.0), ("a", "y", 1.5), ("a", "x", 1.0), ("a", "X ", 3.0), ("c", "z", 1.0)], "domain string, label string, at double")
    assert enum_range(labels, ["a", "b"], ["at"]).collect() == [(["x", "y", "X "], None)]
