"""Reports and checks over the user-account tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.functions.columns import audit_timestamps, epoch_ms, from_epoch_ms
from assetflow.functions.jsonfn import json_build_object
from assetflow.operators.relational import (
    anti_join,
    duplicate_keys,
    filter_equals,
    filter_in_list,
    last_per_key,
    lookup_join,
    semi_join,
)
from assetflow.sources.tables import read_table

SETTING_KEYS = ["resource_type", "resource_id", "setting_group"]
USER_RESOURCE = "USER"


def effective_settings(settings: DataFrame) -> DataFrame:
    """The latest stored row (highest id) per resource and setting group."""
    return last_per_key(settings.select("id", *SETTING_KEYS, "settings", "description"), SETTING_KEYS, "id")


def current_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective setting per (resource_type, resource_id, setting_group), compared exactly."""
    return effective_settings(read_table(spark, data_dir, "resource_settings")).select(
        *SETTING_KEYS, "id", "settings", "description"
    )


def settings_maps(settings: DataFrame) -> DataFrame:
    """Per user resource: a map from setting group to (resource_type, settings, description).

    Each group's highest-id row wins, so map keys are unique.
    """
    users = settings.where(F.col("resource_type") == F.lit(USER_RESOURCE))
    latest = effective_settings(users)
    entry = F.struct(
        F.col("setting_group"),
        F.struct("resource_type", "settings", "description"),
    )
    return latest.groupBy("resource_id").agg(F.map_from_entries(F.collect_list(entry)).alias("settings"))


def user_settings_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of each user nested into one map, as stored in a backup."""
    return settings_maps(read_table(spark, data_dir, "resource_settings"))


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(email, organization_id) pairs held by more than one account, with counts."""
    users = read_table(spark, data_dir, "user_accounts").select("email", "organization_id")
    return duplicate_keys(users, ["email", "organization_id"])


def dangling_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role memberships whose role or user does not exist (each membership row reported)."""
    members = read_table(spark, data_dir, "role_members")
    roles = read_table(spark, data_dir, "account_roles").select(F.col("id").alias("role_id"), F.lit(True).alias("_r"))
    users = read_table(spark, data_dir, "user_accounts").select(F.col("id").alias("user_id"), F.lit(True).alias("_u"))
    checked = members.join(roles, "role_id", "left").join(users, "user_id", "left")
    return checked.select(
        "role_id",
        "user_id",
        F.col("_r").isNull().alias("missing_role"),
        F.col("_u").isNull().alias("missing_user"),
    ).where(F.col("missing_role") | F.col("missing_user"))


def users_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding at least one API key, each once."""
    users = read_table(spark, data_dir, "user_accounts").select("id", "email")
    keys = read_table(spark, data_dir, "api_keys").select(F.col("user_id").alias("id"))
    return semi_join(users, keys, ["id"])


def users_without_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose organization_id matches no organization (NULL included)."""
    users = read_table(spark, data_dir, "user_accounts").select("id", "organization_id")
    orgs = read_table(spark, data_dir, "organizations").select(F.col("id").alias("organization_id"))
    return anti_join(users, orgs, ["organization_id"]).select("id", "organization_id")


def users_with_orgid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with the code of its organization, NULL when unknown."""
    users = read_table(spark, data_dir, "user_accounts").select("id", "organization_id")
    orgs = read_table(spark, data_dir, "organizations")
    return lookup_join(users, orgs, "organization_id", "id", ["orgid"])


def roles_with_organizations(roles: DataFrame, orgs: DataFrame) -> DataFrame:
    """Roles joined to their organizations: role_id, name, description, organization_id, orgid."""
    return roles.join(orgs.select(F.col("id").alias("organization_id"), "orgid"), "organization_id").select(
        F.col("id").alias("role_id"), "name", "description", "organization_id", "orgid"
    )


def memberships_with_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each membership with its role and the role's organization code (inner joins)."""
    members = read_table(spark, data_dir, "role_members")
    sub = roles_with_organizations(
        read_table(spark, data_dir, "account_roles"), read_table(spark, data_dir, "organizations")
    )
    return members.join(sub, "role_id").select(
        "user_id", "role_id", "name", "description", "organization_id", "orgid"
    )


def users_by_status(spark: SparkSession, data_dir: str, statuses: list[str] | None = None) -> DataFrame:
    """Users whose status is in ``statuses`` (default active and invited), exactly."""
    wanted = statuses if statuses is not None else ["active", "invited"]
    users = read_table(spark, data_dir, "user_accounts").select("id", "status")
    return filter_in_list(users, "status", wanted)


def active_users_of(spark: SparkSession, data_dir: str, organization_id: int = 37, status: str = "active") -> DataFrame:
    """Users of one organization with one status (both exact)."""
    users = read_table(spark, data_dir, "user_accounts").select("id", "email", "organization_id", "status")
    return filter_equals(users, organization_id=organization_id, status=status)


def account_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """created_at and locked_at as epoch milliseconds, and created_at converted back."""
    users = read_table(spark, data_dir, "user_accounts")
    ms = epoch_ms("created_at")
    return users.select(
        "id",
        ms.alias("created_at_ms"),
        epoch_ms("locked_at").alias("locked_at_ms"),
        from_epoch_ms(ms).alias("created_at_back"),
    )


AUDIT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def stamped_roles(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = AUDIT_AS_OF) -> DataFrame:
    """Roles about to be written, with created_at and updated_at set to one run time."""
    roles = read_table(spark, data_dir, "account_roles").select("id", "created_at", "updated_at")
    return audit_timestamps(roles, ["created_at", "updated_at"], as_of)


def role_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role, a JSON record of name, description, organization_id and orgid (nulls kept)."""
    roles = read_table(spark, data_dir, "account_roles")
    with_org = lookup_join(roles, read_table(spark, data_dir, "organizations"), "organization_id", "id", ["orgid"])
    doc = json_build_object(
        ("name", F.col("name")),
        ("description", F.col("description")),
        ("organization_id", F.col("organization_id")),
        ("orgid", F.col("orgid")),
    )
    return with_org.select("id", doc.alias("role_json"))


# Reference SQL for the reports above, over the account tables by name.

CURRENT_SETTINGS_SQL = """
SELECT resource_type, resource_id, setting_group, id, settings, description
FROM resource_settings s
WHERE id = (SELECT max(id) FROM resource_settings t WHERE t.resource_type = s.resource_type
            AND t.resource_id = s.resource_id AND t.setting_group = s.setting_group)
"""

DUPLICATE_ACCOUNTS_SQL = """
SELECT email, organization_id, count(*) AS n FROM user_accounts
WHERE email IS NOT NULL AND organization_id IS NOT NULL
GROUP BY email, organization_id HAVING count(*) > 1
"""

DANGLING_MEMBERSHIPS_SQL = """
SELECT m.role_id, m.user_id, r.id IS NULL AS missing_role, u.id IS NULL AS missing_user
FROM role_members m
LEFT JOIN account_roles r ON r.id = m.role_id
LEFT JOIN user_accounts u ON u.id = m.user_id
WHERE r.id IS NULL OR u.id IS NULL
"""

USERS_WITH_KEYS_SQL = """
SELECT id, email FROM user_accounts u WHERE EXISTS (SELECT 1 FROM api_keys k WHERE k.user_id = u.id)
"""

USERS_WITHOUT_ORGANIZATION_SQL = """
SELECT id, organization_id FROM user_accounts u
WHERE NOT EXISTS (SELECT 1 FROM organizations o WHERE o.id = u.organization_id)
"""

USERS_WITH_ORGID_SQL = """
SELECT u.id, u.organization_id, o.orgid FROM user_accounts u LEFT JOIN organizations o ON o.id = u.organization_id
"""

MEMBERSHIPS_WITH_ROLES_SQL = """
SELECT m.user_id, m.role_id, r.name, r.description, r.organization_id, o.orgid
FROM role_members m
JOIN (account_roles r JOIN organizations o ON o.id = r.organization_id) ON r.id = m.role_id
"""

USERS_BY_STATUS_SQL = "SELECT id, status FROM user_accounts WHERE status IN ('active', 'invited')"

ACTIVE_USERS_OF_SQL = """
SELECT id, email, organization_id, status FROM user_accounts WHERE organization_id = 37 AND status = 'active'
"""

ACCOUNT_EPOCH_MS_SQL = """
SELECT id, CAST(floor(epoch_us(created_at) / 1000) AS BIGINT) AS created_at_ms,
       CAST(floor(epoch_us(locked_at) / 1000) AS BIGINT) AS locked_at_ms,
       make_timestamp(CAST(floor(epoch_us(created_at) / 1000) AS BIGINT) * 1000) AS created_at_back
FROM user_accounts
"""

STAMPED_ROLES_SQL = """
SELECT id, TIMESTAMP '2026-07-01 00:00:00' AS created_at, TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM account_roles
"""
