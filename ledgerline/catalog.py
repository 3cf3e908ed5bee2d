"""Named jobs of the library, for the command line and for callers that pick jobs by name."""

from __future__ import annotations

from ledgerline.plans import (
    analytics, boundary_jobs, delivery_jobs, geography, place_repair, portfolio, profiling, quality, summaries,
    workbook_jobs,
)
from ledgerline.streaming import jobs as streaming_jobs

JOBS = {
    # Long table, reconciliation and exports.
    "funding_long": portfolio.funding_long,
    "legacy_funding_long": portfolio.legacy_funding_long,
    "discrepancy_report": portfolio.discrepancy_report,
    "discrepancy_causes": portfolio.discrepancy_causes,
    "geography_cuts": portfolio.geography_cuts,
    # Summaries.
    "mechanism_year_totals": summaries.mechanism_year_totals,
    "province_year_funding": summaries.province_year_funding,
    "sector_year_funding": summaries.sector_year_funding,
    "partner_portfolio": summaries.partner_portfolio,
    "mechanism_district_coverage": summaries.mechanism_district_coverage,
    "mechanism_reconciliation": summaries.mechanism_reconciliation,
    "mechanism_year_span": summaries.mechanism_year_span,
    "granularity_levels": summaries.granularity_levels,
    "district_amount_pivot": summaries.district_amount_pivot,
    "top_districts_by_funding": summaries.top_districts_by_funding,
    "tec_variation": summaries.tec_variation,
    "start_date_frequency": summaries.start_date_frequency,
    "place_group_count": summaries.place_group_count,
    "mechanism_descriptor_consistency": summaries.mechanism_descriptor_consistency,
    # Place audits and enrichment.
    "district_crosswalk": geography.district_crosswalk,
    "province_crosswalk": geography.province_crosswalk,
    "crosswalk_export": geography.crosswalk_export,
    "layer_districts_per_province": geography.layer_districts_per_province,
    "province_name_comparison": geography.province_name_comparison,
    "district_code_comparison": geography.district_code_comparison,
    "crosswalk_audit": geography.crosswalk_audit,
    "unknown_district_codes": geography.unknown_district_codes,
    "unfunded_districts": geography.unfunded_districts,
    "province_code_consistency": geography.province_code_consistency,
    "name_code_consistency": geography.name_code_consistency,
    "district_key_cardinality": geography.district_key_cardinality,
    "place_review": geography.place_review,
    "unmatched_places": geography.unmatched_places,
    "geo_enriched": geography.geo_enriched,
    "district_facts_geometry": geography.district_facts_geometry,
    "geojoin_double_counting": geography.geojoin_double_counting,
    "district_facts_by_code": geography.district_facts_by_code,
    "district_funding_map": geography.district_funding_map,
    "province_funding_map": geography.province_funding_map,
    "region_year_funding": geography.region_year_funding,
    "layer_vintage_diff": geography.layer_vintage_diff,
    "place_repair": place_repair.place_repair,
    # Sheet quality and profiles.
    "dedup_sheet_rows": quality.dedup_sheet_rows,
    "year_columns": quality.year_columns_job,
    "unpivot_years": quality.unpivot_years,
    "export_csv": quality.export_sheet_csv,
    "validate_sheet_rows": quality.validate_sheet_rows,
    "sheet_file_summary": quality.sheet_file_summary,
    "column_profile": profiling.column_profile,
    "numeric_profile": profiling.numeric_profile,
    "value_extremes": profiling.value_extremes,
    "value_frequencies": profiling.value_frequencies,
    "late_load_report": quality.late_load_report,
    # Raw deliveries.
    "ingest_workbooks": workbook_jobs.ingest_workbooks,
    "workbook_inventory": workbook_jobs.workbook_inventory_job,
    "workbook_version_merge": workbook_jobs.workbook_version_merge,
    "workbook_portfolio_export": workbook_jobs.workbook_portfolio_export,
    "start_date_repair": workbook_jobs.start_date_repair,
    "delivery_amount_changes": delivery_jobs.delivery_amount_changes,
    "workbook_header_drift": delivery_jobs.workbook_header_drift,
    "harmonized_portfolio": delivery_jobs.harmonized_portfolio,
    "ingest_boundaries": boundary_jobs.ingest_boundaries,
    "boundary_set_inventory": boundary_jobs.boundary_set_inventory,
    "boundary_release_impact": boundary_jobs.boundary_release_impact,
    "raw_portfolio_geojoin": boundary_jobs.raw_portfolio_geojoin,
    # Analytics.
    "alias_clusters": analytics.alias_clusters,
    "district_name_recode": analytics.district_name_recode,
    "province_name_recode": analytics.province_name_recode,
    "approx_amount_quantiles": analytics.approx_amount_quantiles,
    "approx_distinct_places": analytics.approx_distinct_places,
    "approx_top_districts": analytics.approx_top_districts,
    "granularity_inference": analytics.granularity_inference,
    "district_code_inference": analytics.district_code_inference,
    "amount_anomaly_scoring": analytics.amount_anomaly_scoring,
    # Streaming, run over everything available now.
    "streaming_long_append": streaming_jobs.streaming_long_append,
    "streaming_mechanism_totals": streaming_jobs.streaming_mechanism_totals,
    "load_volume_by_month": streaming_jobs.load_volume_by_month,
    "incremental_workbook_ingest": streaming_jobs.incremental_workbook_ingest,
}
