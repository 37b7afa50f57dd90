"""JDBC reader and writer settings; no database is started, so only options and filters are checked."""

import pytest

from assetflow.sources.jdbc import connection_options, equality_filter, partition_options


def test_connection_options_carry_properties():
    # Made-up connection settings for the test.
    opts = connection_options("jdbc:postgresql://db/x", "public.users", {"user": "u", "driver": "org.postgresql.Driver"})
    assert opts == {
        "url": "jdbc:postgresql://db/x", "dbtable": "public.users", "fetchsize": "10000",
        "user": "u", "driver": "org.postgresql.Driver",
    }


def test_partition_options_check_bounds():
    assert partition_options("id", 1, 1000, 8) == {
        "partitionColumn": "id", "lowerBound": "1", "upperBound": "1000", "numPartitions": "8",
    }
    with pytest.raises(ValueError):
        partition_options("id", 5, 5, 8)
    with pytest.raises(ValueError):
        partition_options("id", 1, 10, 0)
    with pytest.raises(ValueError):
        partition_options("id", None, 10, 2)


def test_parameters_become_filters(spark):
    rows = [(1, "a@x.org", 7), (2, "b@x.org", 7), (3, "a@x.org", 8), (4, None, 7)]
    df = spark.createDataFrame(rows, "id long, email string, organization_id long")
    cond = equality_filter({"email": ["a@x.org", "c@x.org"], "organization_id": 7})
    assert [r.id for r in df.where(cond).collect()] == [1]
    assert equality_filter({}) is None
    # A quote in a value stays a value: it is compared, never spliced into SQL text.
    assert df.where(equality_filter({"email": "x' OR '1'='1"})).count() == 0
