"""Registry of the named jobs, for the command line and for tests."""

from __future__ import annotations

from lakeshift.plans import (analysis_jobs, content_jobs, inventory_jobs, ledger_jobs, metadata_jobs, model_jobs, storage_jobs, stream_jobs,
                             run_jobs, table_jobs, workspace_jobs)

JOBS = {
    "scan_blob_manifest": storage_jobs.scan_blob_manifest,
    "container_sizes": storage_jobs.container_sizes,
    "small_files_by_container": storage_jobs.small_files_by_container,
    "stale_data_by_container": storage_jobs.stale_data_by_container,
    "directory_size_rollup": storage_jobs.directory_size_rollup,
    "duplicate_content_groups": storage_jobs.duplicate_content_groups,
    "listing_quality_by_account": storage_jobs.listing_quality_by_account,
    "sync_plan": storage_jobs.sync_plan,
    "sync_backlog_by_container": storage_jobs.sync_backlog_by_container,
    "workspace_sync_volume": storage_jobs.workspace_sync_volume,
    "reconcile_blob_contents": storage_jobs.reconcile_blob_contents,
    "sync_apply_ledger": content_jobs.sync_apply_ledger,
    "reconcile_copied_tables": content_jobs.reconcile_copied_tables,
    "latest_copy_status": ledger_jobs.latest_copy_status,
    "copy_failure_summary": ledger_jobs.copy_failure_summary,
    "copy_throughput_hourly": ledger_jobs.copy_throughput_hourly,
    "sync_summary": ledger_jobs.sync_summary,
    "resume_storage_sync": ledger_jobs.resume_storage_sync,
    "copy_wave_plan": ledger_jobs.copy_wave_plan,
    "read_listing_documents": metadata_jobs.read_listing_documents,
    "read_secret_values": metadata_jobs.read_secret_values,
    "sanitize_job_documents": metadata_jobs.sanitize_job_documents,
    "sanitize_job_tasks": metadata_jobs.sanitize_job_tasks,
    "migrate_clusters": metadata_jobs.migrate_clusters,
    "remap_cluster_ids": metadata_jobs.remap_cluster_ids,
    "jobs_with_unmapped_clusters": metadata_jobs.jobs_with_unmapped_clusters,
    "rewrite_jobs_for_target": metadata_jobs.rewrite_jobs_for_target,
    "job_notebook_check": metadata_jobs.job_notebook_check,
    "job_cutover_plan": metadata_jobs.job_cutover_plan,
    "migrate_jobs": metadata_jobs.migrate_jobs,
    "job_mapping_roundtrip": metadata_jobs.job_mapping_roundtrip,
    "failed_job_creates": metadata_jobs.failed_job_creates,
    "duplicate_job_creates": metadata_jobs.duplicate_job_creates,
    "job_name_collisions": metadata_jobs.job_name_collisions,
    "migrate_secret_scopes": metadata_jobs.migrate_secret_scopes,
    "placeholder_secrets_by_scope": metadata_jobs.placeholder_secrets_by_scope,
    "unused_secret_values": metadata_jobs.unused_secret_values,
    "normalize_workspaces": inventory_jobs.normalize_workspaces,
    "normalize_subnets": inventory_jobs.normalize_subnets,
    "distinct_security_groups": inventory_jobs.distinct_security_groups,
    "lake_accounts": inventory_jobs.lake_accounts,
    "match_private_endpoints": inventory_jobs.match_private_endpoints,
    "access_connectors": inventory_jobs.access_connectors,
    "target_storage_names": inventory_jobs.target_storage_names,
    "target_workspace_plan": inventory_jobs.target_workspace_plan,
    "target_network_plan": inventory_jobs.target_network_plan,
    "target_container_plan": inventory_jobs.target_container_plan,
    "target_firewall_rules": inventory_jobs.target_firewall_rules,
    "target_role_grants": inventory_jobs.target_role_grants,
    "target_connector_and_endpoint_plan": inventory_jobs.target_connector_and_endpoint_plan,
    "table_storage_footprint": table_jobs.table_storage_footprint,
    "orphan_blobs_by_container": table_jobs.orphan_blobs_by_container,
    "migrate_catalog_tables": table_jobs.migrate_catalog_tables,
    "attach_arrived_tables": table_jobs.attach_arrived_tables,
    "mounts_to_recreate": table_jobs.mounts_to_recreate,
    "external_locations_to_create": table_jobs.external_locations_to_create,
    "temporary_storage_grants": table_jobs.temporary_storage_grants,
    "workspace_move_groups": table_jobs.workspace_move_groups,
    "clone_table": table_jobs.clone_table,
    "attach_external_table": table_jobs.attach_external_table,
    "notebook_census": workspace_jobs.notebook_census,
    "reconcile_workspace_objects": workspace_jobs.reconcile_workspace_objects,
    "migrate_notebooks": workspace_jobs.migrate_notebooks,
    "validate_migration": workspace_jobs.validate_migration,
    "decommission_check": workspace_jobs.decommission_check,
    "migration_report": workspace_jobs.migration_report,
    "workspace_readiness": workspace_jobs.workspace_readiness,
    "approx_distinct_objects_by_account": analysis_jobs.approx_distinct_objects_by_account,
    "approx_size_quantiles_by_container": analysis_jobs.approx_size_quantiles_by_container,
    "approx_heavy_prefixes": analysis_jobs.approx_heavy_prefixes,
    "sampled_digest_audit": analysis_jobs.sampled_digest_audit,
    "quarantine_malformed_documents": analysis_jobs.quarantine_malformed_documents,
    "task_dependency_depth": analysis_jobs.task_dependency_depth,
    "job_graph_problems": analysis_jobs.job_graph_problems,
    "stream_copy_progress": stream_jobs.stream_copy_progress,
    "stream_copy_windows": stream_jobs.stream_copy_windows,
    "stream_copy_sessions": stream_jobs.stream_copy_sessions,
    "stream_retry_alerts": stream_jobs.stream_retry_alerts,
    "stream_manifest_upsert": stream_jobs.stream_manifest_upsert,
    "stream_job_definition_upsert": stream_jobs.stream_job_definition_upsert,
    "copy_failure_risk": model_jobs.copy_failure_risk,
    "copy_duration_model": model_jobs.copy_duration_model,
    "export_source_config": run_jobs.export_source_config,
    "plan_target_resources": run_jobs.plan_target_resources,
    "workspace_migration_run": run_jobs.workspace_migration_run,
}

# Columns holding JSON text, compared as parsed documents rather than as text.
JSON_COLUMNS: dict[str, tuple[str, ...]] = {
    "sanitize_job_documents": ("doc",),
    "sanitize_job_tasks": ("task",),
    "rewrite_jobs_for_target": ("definition",),
    "migrate_clusters": ("definition",),
    "lake_accounts": ("cors", "network_rules"),
    "access_connectors": ("identity",),
}
