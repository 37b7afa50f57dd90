"""Upkeep of the account tables: merging duplicate accounts, and clearing all but retained ones.

Both jobs write the changed tables to a new folder and leave their inputs as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.operators.ids import max_key
from assetflow.plans.ingest import write_outputs
from assetflow.plans.snapshot import USER_RESOURCE, backup, read_key_list, restore, select_users, snapshot_rows
from assetflow.session import new_output_dir
from assetflow.sources.tables import read_table


def of_user() -> Column:
    """Whether a setting belongs to a user (its type compared exactly)."""
    return F.col("resource_type").eqNullSafe(USER_RESOURCE)


def holdings(members: DataFrame, keys: DataFrame, settings: DataFrame) -> DataFrame:
    """Per ``user_id``: distinct ``roles``, ``keys``, and distinct ``setting_groups``."""
    roles = members.select("user_id", "role_id").distinct().groupBy("user_id").agg(F.count("*").alias("roles"))
    held = keys.groupBy("user_id").agg(F.count("*").alias("keys"))
    groups = settings.where(of_user()).select(F.col("resource_id").alias("user_id"), "setting_group").distinct()
    groups = groups.groupBy("user_id").agg(F.count("*").alias("setting_groups"))
    return roles.join(held, "user_id", "full").join(groups, "user_id", "full")


def _count(name: str) -> Column:
    return F.coalesce(name, F.lit(0).cast("long")).alias(name)


# -- merging duplicate accounts -------------------------------------------------------------

def absorbed_accounts(users: DataFrame) -> DataFrame:
    """``absorbed`` and ``survivor``: accounts whose email and organization a lower id has too."""
    named = users.where("email is not null and organization_id is not null").select("id", "email", "organization_id")
    firsts = named.groupBy("email", "organization_id").agg(F.min("id").alias("survivor"), F.count("*").alias("_n")).where("_n > 1")
    return named.join(firsts, ["email", "organization_id"]).where("id > survivor").select(F.col("id").alias("absorbed"), "survivor")


def point_to_survivors(rows: DataFrame, column: str, absorbed: DataFrame, which: Column | None = None) -> DataFrame:
    """``rows`` with the ids in ``column`` replaced by those of the accounts that took them over.

    Every row stays, repeated ones too. ``which`` restricts the change to some rows.
    """
    found = F.col(column) == F.col("absorbed")
    joined = rows.join(absorbed, found if which is None else found & which, "left")
    return joined.withColumn(column, F.coalesce("survivor", column)).select(rows.columns)


def merge_duplicates(users: DataFrame, members: DataFrame, keys: DataFrame, settings: DataFrame, out_dir: str) -> DataFrame:
    """Merge accounts of one email and organization into the one with the lowest id.

    It takes over the roles, API keys and settings of the others and the invitations
    they sent; the others are removed. Accounts without an organization stay apart.
    Writes the four tables under ``out_dir`` and returns one row per account left.
    """
    spark = users.sparkSession
    absorbed = absorbed_accounts(users)
    left = users.join(absorbed, F.col("id") == F.col("absorbed"), "left_anti")
    write_outputs({
        "user_accounts": point_to_survivors(left, "invited_by_id", absorbed),
        "role_members": point_to_survivors(members, "user_id", absorbed),
        "api_keys": point_to_survivors(keys, "user_id", absorbed),
        "resource_settings": point_to_survivors(settings, "resource_id", absorbed, of_user()),
    }, out_dir)
    accounts, *others = (spark.read.parquet(f"{out_dir}/{name}") for name in ("user_accounts", "role_members", "api_keys", "resource_settings"))
    taken = absorbed.groupBy(F.col("survivor").alias("user_id")).agg(F.sort_array(F.collect_list("absorbed")).alias("absorbed"))
    report = accounts.withColumn("user_id", F.col("id")).join(taken, "user_id", "left").join(holdings(*others), "user_id", "left")
    return report.select(
        "id", "email", "organization_id", "invited_by_id", F.coalesce("absorbed", F.array().cast("array<bigint>")).alias("absorbed"),
        _count("roles"), _count("keys"), _count("setting_groups"),
    )


def merge_duplicates_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the duplicate accounts of ``data_dir`` into a new folder."""
    t = [read_table(spark, data_dir, name) for name in ("user_accounts", "role_members", "api_keys", "resource_settings")]
    return merge_duplicates(*t, out_dir or new_output_dir(spark, "merge-accounts"))


# -- clearing all but retained accounts -----------------------------------------------------

def retain_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clear all accounts of ``data_dir`` except those named in its retain list.

    The retained accounts are backed up first, then restored from that backup into the
    emptied tables: under new ids, which no earlier account had, with their roles, keys and
    settings. The backup goes to ``backup`` under ``out_dir``, the new tables to
    ``tables``. Returns for every account on the list what became of it and what it holds.
    """
    out = out_dir or new_output_dir(spark, "retain-accounts")
    backup(spark, data_dir, f"{out}/backup")
    users, orgs, roles, settings = (
        read_table(spark, data_dir, name) for name in ("user_accounts", "organizations", "account_roles", "resource_settings")
    )
    restored = restore(snapshot_rows(spark, f"{out}/backup"), orgs, users.limit(0), roles, settings, f"{out}/restored", last_id=max_key(users, "id"))
    new = {name: spark.read.parquet(f"{out}/restored/{name}") for name in ("user_accounts", "role_members", "api_keys", "account_roles", "resource_settings")}
    write_outputs(new | {
        "account_roles": roles.unionByName(new["account_roles"]),
        "resource_settings": settings.where(~of_user()).unionByName(new["resource_settings"]),
    }, f"{out}/tables")
    held = holdings(new["role_members"], new["api_keys"], new["resource_settings"]).withColumnRenamed("user_id", "new_id")
    selected = select_users(users, read_key_list(read_table(spark, data_dir, "retain_emails"))).select(F.col("id").alias("old_id"))
    # Users of unknown organizations are not in the backup.
    return selected.join(restored, "old_id", "left").join(held, "new_id", "left").select(
        "old_id", F.coalesce("outcome", F.lit("unknown_organization")).alias("outcome"), "new_id",
        _count("roles"), _count("keys"), _count("setting_groups"),
    )
