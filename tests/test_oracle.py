"""Reports with a plain-SQL statement of their result, checked against DuckDB."""

import pytest

from assetflow.plans import accounts, domains, requests, warehouse
from tests.oracle_compare import duckdb_rows, same_rows

CASES = [
    (warehouse.live_storages, warehouse.LIVE_STORAGES_SQL),
    (warehouse.qualified_names, warehouse.QUALIFIED_NAMES_SQL),
    (warehouse.live_by_used_space, warehouse.LIVE_BY_USED_SPACE_SQL),
    (warehouse.top_organizations, warehouse.TOP_ORGANIZATIONS_SQL),
    (warehouse.warehouse_without_nan, warehouse.WAREHOUSE_WITHOUT_NAN_SQL),
    (warehouse.live_name_duplicates, warehouse.LIVE_NAME_DUPLICATES_SQL),
    (warehouse.live_summary, warehouse.LIVE_SUMMARY_SQL),
    (accounts.current_settings, accounts.CURRENT_SETTINGS_SQL),
    (accounts.duplicate_accounts, accounts.DUPLICATE_ACCOUNTS_SQL),
    (accounts.dangling_memberships, accounts.DANGLING_MEMBERSHIPS_SQL),
    (accounts.users_with_keys, accounts.USERS_WITH_KEYS_SQL),
    (accounts.users_without_organization, accounts.USERS_WITHOUT_ORGANIZATION_SQL),
    (accounts.users_with_orgid, accounts.USERS_WITH_ORGID_SQL),
    (accounts.memberships_with_roles, accounts.MEMBERSHIPS_WITH_ROLES_SQL),
    (accounts.users_by_status, accounts.USERS_BY_STATUS_SQL),
    (accounts.active_users_of, accounts.ACTIVE_USERS_OF_SQL),
    (accounts.account_epoch_ms, accounts.ACCOUNT_EPOCH_MS_SQL),
    (accounts.stamped_roles, accounts.STAMPED_ROLES_SQL),
    (requests.parent_counts, requests.PARENT_COUNTS_SQL),
    (requests.merge_rule_messages, requests.MERGE_RULE_MESSAGES_SQL),
    (requests.orphan_parents, requests.ORPHAN_PARENTS_SQL),
    (domains.domain_ranges, domains.DOMAIN_RANGES_SQL),
    (domains.distinct_type_lists, domains.DISTINCT_TYPE_LISTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    d = f"{data_root}/{folder}"
    df = query(spark, d)
    ok, why = same_rows(df.collect(), duckdb_rows(d, sql))
    assert ok, why
