"""Every ready-made job by name, for the command line and the test suite."""

from __future__ import annotations

from pacecurve.plans import checks, counts, editions, epidemic, labels, matching, progress, published, report

JOBS = {
    # progress feed
    "latest_observations": progress.latest_observations,
    "pace_first": progress.pace_first,
    "pace_full": progress.pace_full,
    "pace_boosters": progress.pace_boosters,
    "pace_history": progress.pace_history,
    "coverage_rank": progress.coverage_rank,
    "stalled_entities": progress.stalled_entities,
    "projected_completion_date": progress.projected_completion_date,
    "reportable_rows": progress.reportable_rows,
    "paired_snapshots": progress.paired_snapshots,
    "enrich_null_safe": progress.enrich_null_safe,
    "dose_gap_latest": progress.dose_gap_latest,
    "coverage_milestones": progress.coverage_milestones,
    "vaccine_product_usage": progress.vaccine_product_usage,
    "pace_phases": progress.pace_phases,
    "weeks_to_target_range": progress.weeks_to_target_range,
    # count feeds
    "wide_header_dates": counts.wide_header_dates,
    "wide_to_long": counts.wide_to_long,
    "count_feeds_load": counts.count_feeds_load,
    "subregion_rollup": counts.subregion_rollup,
    "total_series": counts.total_series,
    "onset_alignment": counts.onset_alignment,
    "daily_increments": counts.daily_increments,
    "daily_increments_signed": counts.daily_increments_signed,
    "weekly_totals_pooled": counts.weekly_totals_pooled,
    "weekly_totals_per_series": counts.weekly_totals_per_series,
    "weekly_curves": counts.weekly_curves,
    "latest_cumulative_counts": counts.latest_cumulative_counts,
    "top_entities_by_cases": counts.top_entities_by_cases,
    "peak_week": counts.peak_week,
    "weekly_death_ratio": counts.weekly_death_ratio,
    "world_curve_gap": counts.world_curve_gap,
    "weekly_totals_quantiles_approx": counts.weekly_totals_quantiles_approx,
    "provinces_per_country_approx": counts.provinces_per_country_approx,
    "country_daily_new_cases": counts.country_daily_new_cases,
    "seven_day_average_cases": counts.seven_day_average_cases,
    "province_case_share": counts.province_case_share,
    # repaired totals
    "repaired_totals": epidemic.repaired_totals,
    "death_lag": epidemic.death_lag,
    "weekly_incidence": epidemic.weekly_incidence,
    "similar_curves": epidemic.similar_curves,
    # labels
    "entity_labels": labels.entity_labels,
    "translated_labels": labels.translated_labels,
    "localized_dates": labels.localized_dates,
    "localized_dates_pt": labels.localized_dates_pt,
    "drop_empty": labels.drop_empty,
    "code_name_conflicts": labels.code_name_conflicts,
    "dictionary_trim_collisions": labels.dictionary_trim_collisions,
    # name matching
    "matched_entities": matching.matched_entities,
    "unmatched_entities": matching.unmatched_entities,
    "name_suggestions": matching.name_suggestions,
    "feed_only_countries": matching.feed_only_countries,
    "locations_without_progress": matching.locations_without_progress,
    "feed_row_alignment": matching.feed_row_alignment,
    # data quality
    "progress_repeated_rows": checks.progress_repeated_rows,
    "progress_null_profile": checks.progress_null_profile,
    "coverage_out_of_range": checks.coverage_out_of_range,
    "coverage_revisions": checks.coverage_revisions,
    "reporting_gaps": checks.reporting_gaps,
    "count_revisions": checks.count_revisions,
    "count_inner_gaps": checks.count_inner_gaps,
    # report
    "progress_report": report.progress_report,
    "report_round_trip": report.report_round_trip,
    "minmax_scores": report.minmax_scores,
    "heat_table": report.heat_table,
    "heat_table_es": report.heat_table_es,
    "progress_feed_load": report.progress_feed_load,
    "full_dose_report": report.full_dose_report,
    "report_sort_positions": report.report_sort_positions,
    "forecast_accuracy": progress.forecast_accuracy,
    "death_ratio_by_coverage": counts.death_ratio_by_coverage,
    "report_editions": editions.report_editions,
    # published CSV files
    "csv_feed_scan": published.csv_feed_scan,
    "published_unreadable_cells": published.published_unreadable_cells,
    "published_feeds_report": published.published_feeds_report,
    "publication_changes": published.publication_changes,
    "pace_history_changes": published.pace_history_changes,
}
