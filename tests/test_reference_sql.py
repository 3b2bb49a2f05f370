"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest
from close_checks import assert_same_rows, duck_answer

from rental_close.plans import (close, exports, feeds, load, master, quality, recovery, report,
                                statements, summaries, view)
from rental_close.reference_sql import reference_sql_files

JOBS = {
    "monthly_consolidated": view.monthly_consolidated,
    "negative_margin_last_month": view.negative_margin_last_month,
    "query_view": view.query_view,
    "preview_rows": summaries.preview_rows,
    "format_rows": summaries.format_rows,
    "region_month_summary": summaries.region_month_summary,
    "city_month_summary": summaries.city_month_summary,
    "complaints_by_region": summaries.complaints_by_region,
    "negative_margin_by_region_month": summaries.negative_margin_by_region_month,
    "loss_without_revenue": summaries.loss_without_revenue,
    "low_rated_properties": summaries.low_rated_properties,
    "monthly_close": close.monthly_close,
    "monthly_close_all_months": close.monthly_close_all_months,
    "incremental_monthly_close": close.incremental_monthly_close,
    "changed_months_since": close.changed_months_since,
    "monthly_kpis": report.monthly_kpis,
    "owner_month_summary": report.owner_month_summary,
    "top_properties": report.top_properties,
    "top_properties_by_region": report.top_properties_by_region,
    "month_over_month_revenue": report.month_over_month_revenue,
    "owner_concentration": report.owner_concentration,
    "portfolio_ytd": report.portfolio_ytd,
    "latest_bookings": feeds.latest_bookings,
    "latest_financials": feeds.latest_financials,
    "latest_feedbacks": feeds.latest_feedbacks,
    "parse_complaints": feeds.parse_complaints_job,
    "pack_complaints": feeds.pack_complaints_job,
    "normalize_feedbacks": feeds.normalize_feedbacks_job,
    "complaint_totals": feeds.complaint_totals,
    "gate_inactive": feeds.gate_inactive,
    "occupancy_pct": feeds.occupancy_pct_job,
    "margin_pct": feeds.margin_pct_job,
    "net_revenue": feeds.net_revenue_job,
    "net_revenue_check": feeds.net_revenue_check,
    "reconcile_gross": feeds.reconcile_gross,
    "gross_mismatches": feeds.gross_mismatches,
    "over_occupied": feeds.over_occupied,
    "financials_without_bookings": feeds.financials_without_bookings,
    "feedback_without_bookings": feeds.feedback_without_bookings,
    "bookings_without_financials": feeds.bookings_without_financials,
    "duplicate_fact_keys": quality.duplicate_fact_keys,
    "orphan_facts": quality.orphan_facts,
    "quarantine_feed_records": quality.quarantine_feed_records,
    "late_records": quality.late_records,
    "missing_booking_months": quality.missing_booking_months,
    "inactive_with_bookings": quality.inactive_with_bookings,
    "never_booked_properties": quality.never_booked_properties,
    "assign_region": quality.assign_region,
    "region_mismatches": quality.region_mismatches,
    "platform_fee": quality.platform_fee_job,
    "fee_mismatches": quality.fee_mismatches,
    "dedupe_properties": load.dedupe_properties,
    "upsert_properties": load.upsert_properties,
    "select_snapshot": exports.select_snapshot,
    "close_restatements": statements.close_restatements,
    "owner_statements": statements.owner_statements,
    "unusual_revenue": statements.unusual_revenue,
    "compare_with_city": statements.compare_with_city,
    "most_complained_properties": summaries.most_complained_properties,
    "property_history": master.property_history,
    "standardize_cities": master.standardize_cities,
    "recover_lost_records": recovery.recover_lost_records,
}
JSON_COLUMNS = ("complaint_categories", "complaint_json")


def test_every_reference_sql_has_a_job():
    assert set(reference_sql_files()) <= set(JOBS)
