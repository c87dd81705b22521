"""Every job that SQL can state, compared with that SQL on DuckDB over the same tables."""

import pytest

from fleetlens.plans import access, capacity, copy, fleet, inventory, loads, logs, metrics, placement, streams
from tests.oracle import assert_same, duck

CASES = {
    "priority_items": (metrics.priority_items, metrics.PRIORITY_ITEMS_SQL),
    "file_inventory": (capacity.file_inventory, capacity.FILE_INVENTORY_SQL),
    "file_space_union": (capacity.file_space_union, capacity.FILE_SPACE_UNION_SQL),
    "shrink_rank": (capacity.shrink_rank, capacity.SHRINK_RANK_SQL),
    "shrink_plan": (capacity.shrink_plan, capacity.SHRINK_PLAN_SQL),
    "file_volume_match": (capacity.file_volume_match, capacity.FILE_VOLUME_MATCH_SQL),
    "volume_discovery": (capacity.volume_discovery, capacity.VOLUME_DISCOVERY_SQL),
    "volume_eligibility": (capacity.volume_eligibility, capacity.VOLUME_ELIGIBILITY_SQL),
    "volume_reclaim": (capacity.volume_reclaim, capacity.VOLUME_RECLAIM_SQL),
    "capacity_report": (capacity.capacity_report, capacity.CAPACITY_REPORT_SQL),
    "instances_union": (inventory.instances_union, inventory.INSTANCES_UNION_SQL),
    "instance_pivot": (inventory.instance_pivot, inventory.INSTANCE_PIVOT_SQL),
    "instance_property_grid": (inventory.instance_property_grid, inventory.INSTANCE_PROPERTY_GRID_SQL),
    "instances_filter": (inventory.instances_filter, inventory.INSTANCES_FILTER_SQL),
    "server_paths": (inventory.server_paths, inventory.SERVER_PATHS_SQL),
    "group_server_counts": (inventory.group_server_counts, inventory.GROUP_SERVER_COUNTS_SQL),
    "group_version_matrix": (inventory.group_version_matrix, inventory.GROUP_VERSION_MATRIX_SQL),
    "version_gate": (inventory.version_gate, inventory.VERSION_GATE_SQL),
    "version_inventory": (inventory.version_inventory, inventory.VERSION_INVENTORY_SQL),
    "target_selection": (inventory.target_selection, inventory.TARGET_SELECTION_SQL),
    "property_usage": (inventory.property_usage, inventory.PROPERTY_USAGE_SQL),
    "property_conflicts": (inventory.property_conflicts, inventory.PROPERTY_CONFLICTS_SQL),
    "inventory_discovery": (inventory.inventory_discovery, inventory.INVENTORY_DISCOVERY_SQL),
    "policy_checks": (fleet.policy_checks, fleet.POLICY_CHECKS_SQL),
    "query_fanout_failures": (fleet.query_fanout_failures, fleet.QUERY_FANOUT_FAILURES_SQL),
    "message_errors": (fleet.message_errors, fleet.MESSAGE_ERRORS_SQL),
    "ack_summary": (fleet.ack_summary, fleet.ACK_SUMMARY_SQL),
    "block_leaders": (fleet.block_leaders, fleet.BLOCK_LEADERS_SQL),
    "connections_to_close": (fleet.connections_to_close, fleet.CONNECTIONS_TO_CLOSE_SQL),
    "log_level_filter": (logs.log_level_filter, logs.LOG_LEVEL_FILTER_SQL),
    "log_blocks": (logs.log_blocks, logs.LOG_BLOCKS_SQL),
    "log_run_summary": (logs.log_run_summary, logs.LOG_RUN_SUMMARY_SQL),
    "changelog_entries": (logs.changelog_entries, logs.CHANGELOG_ENTRIES_SQL),
    "changelog_versions": (logs.changelog_versions, logs.CHANGELOG_VERSIONS_SQL),
    "message_top_approx": (logs.message_top_approx, logs.MESSAGE_TOP_APPROX_SQL),
    "error_incidents": (logs.error_incidents, logs.ERROR_INCIDENTS_SQL),
    "copy_user_logins": (access.copy_user_logins, access.COPY_USER_LOGINS_SQL),
    "principals_snapshot": (access.principals_snapshot, access.PRINCIPALS_SNAPSHOT_SQL),
    "orphaned_users": (access.orphaned_users, access.ORPHANED_USERS_SQL),
    "role_memberships": (access.role_memberships, access.ROLE_MEMBERSHIPS_SQL),
    "database_owners": (access.database_owners, access.DATABASE_OWNERS_SQL),
    "permissions_resolve": (access.permissions_resolve, access.PERMISSIONS_RESOLVE_SQL),
    "access_script": (access.access_statements, access.ACCESS_SCRIPT_SQL),
    "place_manual": (placement.place_manual, placement.PLACE_MANUAL_SQL),
    "place_existing": (placement.place_existing, placement.PLACE_EXISTING_SQL),
    "place_round_robin": (placement.place_round_robin, placement.PLACE_ROUND_ROBIN_SQL),
    "restore_paths": (placement.restore_paths, placement.RESTORE_PATHS_SQL),
    "latest_backup": (placement.latest_backup, placement.LATEST_BACKUP_SQL),
    "source_fallback": (placement.source_fallback, placement.SOURCE_FALLBACK_SQL),
    "backup_manifest": (placement.backup_manifest, placement.BACKUP_MANIFEST_SQL),
    "metric_unpivot": (metrics.metric_unpivot, metrics.METRIC_UNPIVOT_SQL),
    "discovery_json": (metrics.discovery_json, metrics.DISCOVERY_JSON_SQL),
    "metric_columns": (metrics.metric_columns, metrics.METRIC_COLUMNS_SQL),
    "metric_custom_source": (metrics.metric_custom_source, metrics.METRIC_CUSTOM_SOURCE_SQL),
    "metric_lines": (metrics.metric_lines, metrics.METRIC_LINES_SQL),
    "metric_collection": (metrics.metric_collection, metrics.METRIC_COLLECTION_SQL),
    "backup_age_items": (metrics.backup_age_items, metrics.BACKUP_AGE_ITEMS_SQL),
    "blocking_items": (metrics.blocking_items, metrics.BLOCKING_ITEMS_SQL),
    "log_error_items": (metrics.log_error_items, metrics.LOG_ERROR_ITEMS_SQL),
    "volume_free_items": (metrics.volume_free_items, metrics.VOLUME_FREE_ITEMS_SQL),
    "query_fanout": (fleet.query_fanout, fleet.QUERY_FANOUT_SQL),
    "query_fanout_status": (fleet.query_fanout_status, fleet.QUERY_FANOUT_STATUS_SQL),
    "distinct_logins_approx": (fleet.distinct_logins_approx, fleet.DISTINCT_LOGINS_APPROX_SQL),
    "inventory_load": (loads.inventory_load, loads.INVENTORY_LOAD_SQL),
    "property_values_merge": (loads.property_values_merge, loads.PROPERTY_VALUES_MERGE_SQL),
    "capacity_snapshot_load": (loads.capacity_snapshot_load, loads.CAPACITY_SNAPSHOT_LOAD_SQL),
    "access_snapshot_load": (loads.access_snapshot_load, loads.ACCESS_SNAPSHOT_LOAD_SQL),
    "copy_tables": (copy.copy_tables, copy.COPY_TABLES_SQL),
    "copy_post_sql": (copy.copy_post_sql, copy.COPY_POST_SQL_SQL),
    "query_multi_result": (copy.query_multi_result, copy.QUERY_MULTI_RESULT_SQL),
    "query_source": (copy.query_source, copy.QUERY_SOURCE_SQL),
    "databases_without_backup": (placement.databases_without_backup, placement.DATABASES_WITHOUT_BACKUP_SQL),
    "unused_logins": (access.unused_logins, access.UNUSED_LOGINS_SQL),
    "unresolved_permissions": (access.unresolved_permissions, access.UNRESOLVED_PERMISSIONS_SQL),
    "place_biggest_first": (placement.place_biggest_first, placement.PLACE_BIGGEST_FIRST_SQL),
    "op_logs_ingest": (streams.op_logs_ingest, streams.OP_LOGS_INGEST_SQL),
    "message_errors_stream": (streams.message_errors_stream, streams.MESSAGE_ERRORS_STREAM_SQL),
    "ack_summary_stream": (streams.ack_summary_stream, streams.ACK_SUMMARY_STREAM_SQL),
    "blocking_stream": (streams.blocking_stream, streams.BLOCKING_STREAM_SQL),
    "metric_stream": (streams.metric_stream, streams.METRIC_STREAM_SQL),
    "effective_permissions": (access.effective_permissions, access.EFFECTIVE_PERMISSIONS_SQL),
    "permission_replay_check": (access.permission_replay_check, access.PERMISSION_REPLAY_CHECK_SQL),
    "policy_compliance": (fleet.policy_compliance, fleet.POLICY_COMPLIANCE_SQL),
    "shrink_to_target": (capacity.shrink_to_target, capacity.SHRINK_TO_TARGET_SQL),
    "metric_stream_reload": (streams.metric_stream_reload, streams.METRIC_STREAM_RELOAD_SQL),
    "metric_snapshot": (streams.metric_snapshot, streams.METRIC_SNAPSHOT_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), con, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), duck(odd), sql)
