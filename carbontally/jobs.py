"""The job registry: every job by name, each a function ``(spark, tables_dir)``."""

from __future__ import annotations

from carbontally.plans import ingest, load, organizations, reports, streams, topic

JOBS = {
    "monthly_totals": reports.monthly_totals,
    "latest_events": reports.latest_events,
    "totals_by_month": reports.totals_by_month,
    "totals_report": reports.totals_report,
    "events_per_minute": reports.events_per_minute,
    "latest_minutes": reports.latest_minutes,
    "table_scan": reports.table_scan,
    "month_stamp": reports.month_stamp,
    "duplicate_raw_events": reports.duplicate_raw_events,
    "totals_partitioned_write": reports.totals_partitioned_write,
    "additive_merge": reports.additive_merge,
    "raw_totals_reconciliation": reports.raw_totals_reconciliation,
    "constraint_check": reports.constraint_check,
    "orphan_totals": reports.orphan_totals,
    "organization_totals_report": reports.organization_totals_report,
    "organization_emissions": reports.organization_emissions,
    "organization_emission_lists": reports.organization_emission_lists,
    "organization_emission_chunks": reports.organization_emission_chunks,
    "organizations_without_events": reports.organizations_without_events,
    "organization_activity": reports.organization_activity,
    "seed_organizations": organizations.seed_organizations,
    "organization_delete": organizations.organization_delete,
    "organization_rekey": organizations.organization_rekey,
    "submission_scan": ingest.submission_scan,
    "validate_submissions": ingest.validate_submissions,
    "submission_ingest": ingest.submission_ingest,
    "publish_json": ingest.publish_json,
    "raw_append": ingest.raw_append,
    "ingest_status_counts": ingest.ingest_status_counts,
    "submission_monthly_totals": ingest.submission_monthly_totals,
    "decode_messages": topic.decode_messages,
    "partition_admission": topic.partition_admission,
    "foreign_key_check": topic.foreign_key_check,
    "topic_rate_per_minute": topic.topic_rate_per_minute,
    "topic_monthly_quality": topic.topic_monthly_quality,
    "topic_reject_reasons": topic.topic_reject_reasons,
    "backfill_monthly_totals": topic.backfill_monthly_totals,
    "synthetic_events": load.synthetic_events,
    "synthetic_org_summary": load.synthetic_org_summary,
    "delivery_summary": load.delivery_summary,
    "delivery_errors": load.delivery_errors,
    "delivery_progress": load.delivery_progress,
    "load_test_publish": load.load_test_publish,
    "stream_monthly_totals": streams.stream_monthly_totals,
    "admitted_stream_totals": streams.admitted_stream_totals,
    "stream_replay": streams.stream_replay,
    "stream_bounded_batches": streams.stream_bounded_batches,
    "db_totals_upsert": streams.db_totals_upsert,
    "topic_scan": streams.topic_scan,
    "topic_print": streams.topic_print,
    "stream_events_per_minute": streams.stream_events_per_minute,
    "stream_submission_ingest": streams.stream_submission_ingest,
    "ingest_to_totals": streams.ingest_to_totals,
    "stream_raw_and_totals": streams.stream_raw_and_totals,
    "organization_requests_in_order": organizations.organization_requests_in_order,
    "monthly_trend_report": reports.monthly_trend_report,
    "totals_without_load_tests": load.totals_without_load_tests,
    "dual_write_audit": reports.dual_write_audit,
    "organization_month_gaps": reports.organization_month_gaps,
    "late_message_report": topic.late_message_report,
    "limit_crossings": reports.limit_crossings,
    "suspicious_values": reports.suspicious_values,
    "organization_merge": organizations.organization_merge,
    "retry_rejected_submissions": ingest.retry_rejected_submissions,
}
