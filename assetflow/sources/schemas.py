"""Declared schemas of the tables the jobs read.

Tables are always read with these schemas rather than an inferred one, so a file with an
unexpected column type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
TS, NTZ = TimestampType(), TimestampNTZType()

#: The 28 account columns besides ``id``, in table order.
USER_COLUMNS = [
    ("email", S), ("name", S), ("status", S), ("organization_id", L),
    ("encrypted_password", S), ("created_at", NTZ), ("updated_at", NTZ),
    ("current_sign_in_at", NTZ), ("last_sign_in_at", NTZ), ("current_sign_in_ip", S),
    ("last_sign_in_ip", S), ("invitation_token", S), ("invitation_created_at", NTZ),
    ("invitation_sent_at", NTZ), ("invitation_accepted_at", NTZ), ("invitation_limit", L),
    ("invited_by_id", L), ("invited_by_type", S), ("invitations_count", L),
    ("reset_password_token", S), ("reset_password_sent_at", NTZ),
    ("remember_created_at", NTZ), ("password_changed_at", NTZ), ("sign_in_count", L),
    ("failed_attempts", L), ("unlock_token", S), ("locked_at", NTZ), ("is_mirrored_user", B),
]

USER_TIMESTAMP_COLUMNS = [name for name, dtype in USER_COLUMNS if dtype == NTZ]

SCHEMAS: dict[str, StructType] = {
    # storage inventory
    "organizations": _schema(("id", L), ("orgid", S), ("name", S), ("created_at", NTZ)),
    "storage_records": _schema(("seq", L), ("doc", S), ("excluded_name", S), ("received_at", TS)),
    "warehouse_storages": _schema(
        ("entity_id", L), ("organization_id", S), ("identifier", S), ("deleted", B),
        ("is_duplicate_of", L), ("capture_id", L), ("disk_size_capacity_bytes", D),
        ("disk_size_used_bytes", D), ("dns_name", S), ("entity_source", S), ("captured_at", TS),
    ),
    "storage_links": _schema(("entity_id", L), ("parent_id", L), ("linked_at", TS)),
    "storage_requests": _schema(
        ("request_id", L), ("storage_action", S), ("parent_ids", ArrayType(L)),
        ("child_array", S), ("excluded_name", S), ("submitted_at", TS),
    ),
    # accounts
    "user_accounts": _schema(("id", L), *USER_COLUMNS),
    "account_roles": _schema(
        ("id", L), ("name", S), ("description", S), ("organization_id", L),
        ("created_at", NTZ), ("updated_at", NTZ),
    ),
    "role_members": _schema(("role_id", L), ("user_id", L)),
    "api_keys": _schema(
        ("user_id", L), ("api_key", S), ("generated_count", I), ("jwt_token", S), ("status", S),
    ),
    "resource_settings": _schema(
        ("id", L), ("resource_type", S), ("resource_id", L), ("setting_group", S),
        ("settings", S), ("description", S),
    ),
    "retain_emails": _schema(("line", S)),
    "account_snapshots": _schema(("old_id", L), ("kind", S), ("body", S)),
    "enum_labels": _schema(("id", L), ("database_id", L), ("domain", S), ("label", S), ("sort_order", D)),
    # sales star schema
    "region": _schema(("r_regionkey", I), ("r_name", S)),
    "nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "customer": _schema(
        ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S),
    ),
    "supplier": _schema(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", D)),
    "part": _schema(
        ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I),
        ("p_retailprice", D),
    ),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
        ("o_orderdate", NTZ), ("o_orderpriority", S),
    ),
    "lineitem": _schema(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
        ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
        ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", NTZ),
    ),
    "events": _schema(
        ("event_id", L), ("ts", NTZ), ("user_id", L), ("event_type", S), ("value", D), ("props", S),
    ),
}

#: Tables of the storage and account data set, as copied by ``clone_tables``.
DATASET_TABLES = [
    "organizations", "storage_records", "warehouse_storages", "storage_links",
    "storage_requests", "user_accounts", "account_roles", "role_members", "api_keys",
    "resource_settings", "retain_emails", "account_snapshots",
]
