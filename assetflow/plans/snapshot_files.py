"""Account snapshots that hold one large JSON object per kind, and what accounts they hold.

The original layout of a backup is four files, each a single JSON object that maps the old id
of a user to a body. :func:`keyed_snapshot_rows` reads it into the rows that restore takes,
as :func:`assetflow.plans.snapshot.snapshot_rows` does for JSON Lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.functions.jsonfn import allow_duplicate_keys, is_json_object
from assetflow.sources.keyed_json import read_keyed_json


def keyed_snapshot_rows(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Snapshot rows ``(old_id, kind, body)`` of the files (or folders) given per kind."""
    parts = [
        read_keyed_json(spark, path).select(F.col("key").try_cast("bigint").alias("old_id"), F.lit(kind).alias("kind"), "body")
        for kind, path in files.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _typed(body: Column, key: str, kind: str, dtype: str) -> Column:
    """The value at a key if JSON holds it as that kind of value, else NULL."""
    value = F.try_variant_get(body, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(body, f"$.{key}", dtype))


def snapshot_accounts(rows: DataFrame) -> DataFrame:
    """One row per user of a snapshot: who it is, a role, an API key and the setting groups.

    ``rows`` has ``old_id``, ``kind`` (``user``, ``role``, ``key``, ``settings``) and ``body``.
    Bodies that are no JSON objects count as absent; of several of one kind, the smallest
    text counts. Ids without a user body give no row. Texts are NULL unless JSON strings,
    numbers unless 64-bit integers; of a repeated name in a body the last counts.
    """
    allow_duplicate_keys(rows.sparkSession)
    of_kind = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("body"))).alias(kind)
    users = rows.where(is_json_object("body")).groupBy("old_id").agg(*[of_kind(k) for k in ("user", "role", "key", "settings")])
    parsed = users.where(F.col("user").isNotNull()).select(
        "old_id", *[F.try_parse_json(k).alias(k) for k in ("user", "role", "key")], F.json_object_keys("settings").alias("groups")
    )
    text = lambda kind, key: _typed(F.col(kind), key, "STRING", "string")
    number = lambda key: _typed(F.col("user"), key, "BIGINT", "bigint")
    return parsed.select(
        "old_id", text("user", "email").alias("email"), text("user", "orgid").alias("orgid"),
        number("organization_id").alias("organization_id"), number("created_at").alias("created_at"),
        text("role", "name").alias("role_name"), text("key", "api_key").alias("api_key"),
        F.coalesce(F.array_sort(F.array_distinct("groups")), F.array().cast("array<string>")).alias("setting_groups"),
    )
