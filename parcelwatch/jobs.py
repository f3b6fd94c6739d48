"""Job registry, grouped to match the CLI and README listings."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from parcelwatch.models import failure_risk, late_orders, po_boxes, ship_hours, volume
from parcelwatch.plans.ingest import files, headers, lines
from parcelwatch.plans.linking import addresses, groups
from parcelwatch.plans.monitor import cycle, detect, history, run, stages
from parcelwatch.plans.notify import customers, messages, phrase_rules, redirects, staff
from parcelwatch.plans.operations import centers, feed, lifecycle, ship_times
from parcelwatch.plans.quality import columns, consistency, duplicates, listings
from parcelwatch.plans.review import blind_spots, false_alarms, what_if
from parcelwatch.streaming import current, failures, monitor, notices, orders

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "Monitor runs": (
        run.monitor_run,
        run.monitor_run_legacy,
        run.legacy_parity_report,
        cycle.baseline_seed,
        cycle.baseline_advance,
        cycle.change_cycle,
        cycle.daily_change_cycles,
        cycle.change_cycle_restart,
        history.alert_backfill,
    ),
    "Single detectors": (
        detect.detect_more_packages,
        detect.detect_unshipped,
        detect.detect_failed,
        detect.detect_newly_failed,
        detect.detect_international,
        detect.detect_po_box,
        detect.detect_in_house,
    ),
    "Stage tables": (
        stages.clean_fulfillments,
        stages.clean_orders,
        stages.rollup_orders,
        stages.order_list_pages,
        stages.enrich_orders,
        stages.compare_to_baseline,
        stages.summarize_tracked,
        stages.annotate_lines,
    ),
    "Loading and merging": (
        files.load_warehouse_files,
        headers.load_order_exports,
        headers.upsert_order_headers,
        lines.merge_fulfillment_changes,
        lines.incremental_rollup,
        lines.line_history,
        lines.compact_change_feed,
    ),
    "Notices and worklists": (
        messages.alert_messages,
        customers.customer_package_notices,
        customers.package_manifest,
        customers.tracking_corrections,
        staff.staff_worklist,
        redirects.packages_to_old_address,
        staff.seed_alert_ledger,
        staff.first_time_alerts,
        staff.alert_value_by_site,
        staff.alert_review_sample,
        phrase_rules.phrase_rule_alerts,
    ),
    "Reviewing the detectors": (
        blind_spots.unmonitored_orders,
        blind_spots.partly_shipped_overdue,
        blind_spots.missed_failures,
        blind_spots.baseline_diff,
        blind_spots.list_overflow_report,
        false_alarms.doubtful_package_alerts,
        false_alarms.country_spellings,
        what_if.unshipped_week_outlook,
        what_if.threshold_sweep,
        history.unshipped_alert_outcomes,
    ),
    "Data quality": (
        columns.audit_columns,
        duplicates.duplicate_fulfillments,
        duplicates.duplicate_orders,
        duplicates.order_grain_check,
        consistency.snapshot_feed_reconcile,
        consistency.unmapped_dc_ids,
        consistency.shared_tracking_numbers,
        consistency.header_status_crosscheck,
        listings.recently_updated_lines,
        listings.orders_newest_first,
    ),
    "Warehouse and feed performance": (
        centers.dc_weekly_scorecard,
        centers.dc_failure_spikes,
        centers.distinct_dc_lists,
        centers.daily_backlog,
        centers.approx_active_orders,
        ship_times.ship_time_percentiles,
        ship_times.approx_ship_time_quantiles,
        lifecycle.status_transitions,
        lifecycle.failure_recovery,
        lifecycle.status_outcome_odds,
        feed.feed_lateness,
        feed.noisy_orders,
    ),
    "Linking orders": (
        groups.shipment_groups,
        groups.buyer_identity_groups,
        addresses.similar_addresses,
    ),
    "Streams": (
        monitor.stream_monitor,
        current.stream_line_upsert,
        current.stream_order_rollup,
        notices.stream_package_outbox,
        notices.stream_notice_sessions,
        failures.stream_failure_windows,
        orders.stream_address_alerts,
        orders.stream_ship_deadlines,
    ),
    "Models": (
        late_orders.late_order_model,
        failure_risk.failure_risk_model,
        ship_hours.ship_hours_model,
        volume.dc_volume_forecast,
        po_boxes.po_box_variant_model,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for area in AREAS.values() for job in area}
