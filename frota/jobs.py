"""Registry of jobs that can be run by name, listed in pipeline order."""

from frota.models import (
    forecast,
    match_classifier,
    premiums,
    price_factors,
    segments,
    theft_index,
)
from frota.plans import (
    backfill,
    bronze,
    buyers,
    crosswalk,
    demand,
    dimensions,
    drift,
    duplicates,
    facts,
    gold,
    incremental,
    insurance,
    legacy,
    match_updates,
    matching,
    offers,
    operations,
    price_service,
    prices,
    privacy,
    quality,
    refresh,
    silver,
    theft,
    theft_pages,
    upkeep,
    upserts,
    verdicts,
)
from frota.streaming import alerts
from frota.streaming import prices as price_streams
from frota.streaming import quotes as quote_streams
from frota.streaming import theft as theft_streams

JOB_GROUPS = {
    "Whole refreshes": (
        refresh.full_refresh,
        refresh.conformed_refresh,
        incremental.incremental_refresh,
        refresh.refresh_layers,
    ),
    "Extraction": (
        price_service.price_extract,
        price_service.price_extract_by_type,
        price_service.capped_price_extract,
        price_service.catalog_flatten,
        price_service.edition_pick,
        price_service.response_audit,
        price_service.crawl_progress,
        price_service.missing_list_requests,
        price_service.missing_price_requests,
        theft_pages.theft_extract,
        theft_pages.html_table_cells,
        theft_pages.page_layout_audit,
    ),
    "Bronze": (
        bronze.bronze_price_load,
        bronze.bronze_theft_load,
        bronze.bronze_quote_load,
        bronze.latest_price_snapshot,
        bronze.latest_theft_snapshot,
        drift.landing_drift_check,
        drift.csv_schema_inference,
    ),
    "Silver": (
        silver.silver_prices,
        silver.silver_theft,
        silver.silver_quotes,
        prices.monthly_prices,
        upserts.store_monthly_prices,
        upserts.price_upsert,
        upserts.theft_upsert,
        theft.theft_versions,
    ),
    "Name matching": (
        matching.match_names,
        match_updates.match_incremental,
        matching.match_latest_snapshots,
        crosswalk.name_crosswalk,
        matching.review_queue,
        verdicts.crosswalk_review_merge,
        matching.name_normalization,
        verdicts.name_similarity,
        matching.brand_candidates,
        matching.model_candidates,
        verdicts.match_threshold_curve,
        verdicts.name_clusters,
        verdicts.brand_alias_suggestions,
        duplicates.near_duplicate_models,
    ),
    "Gold": (
        gold.vehicle_360,
        gold.vehicle_360_for_month,
        crosswalk.conformed_vehicle_360,
        gold.current_vehicles,
        backfill.vehicle_360_backfill,
        gold.dashboard_cube,
        dimensions.vehicle_dimensions,
        facts.theft_facts,
        facts.offer_facts,
        dimensions.trim_attributes,
    ),
    "Migration": (
        legacy.vehicle_360_as_written,
        legacy.migration_impact,
        legacy.join_key_collisions,
    ),
    "Prices": (
        prices.price_history,
        prices.price_gap_fill,
        prices.catalog_changes,
        prices.price_outliers,
        prices.top_price_movers,
        prices.depreciation_curve,
        prices.brand_price_index,
    ),
    "Theft": (
        theft.theft_ranking,
        theft.theft_trends,
        theft.risk_band_transitions,
    ),
    "Insurance": (
        insurance.insurance_stats,
        insurance.cheapest_insurers,
        insurance.regional_premiums,
        insurance.quote_price_asof,
        insurance.coverage_summary,
        insurance.premium_outliers,
        offers.active_offers,
        offers.insurer_market_share,
        offers.offer_corrections,
        demand.approx_premium_quantiles,
        demand.approx_distinct_shoppers,
        demand.most_quoted_models,
    ),
    "Buying advice": (
        buyers.ownership_cost,
        buyers.best_buy_vehicles,
        buyers.safer_alternatives,
        buyers.model_year_ladder,
        buyers.premium_risk_correlation,
    ),
    "Learned models": (
        forecast.price_forecast,
        premiums.premium_model,
        price_factors.insurer_price_factors,
        price_factors.bonus_class_factors,
        theft_index.theft_index_estimate,
        match_classifier.match_classifier,
        segments.vehicle_segments,
    ),
    "Quality and privacy": (
        quality.quality_report,
        quality.quote_quarantine,
        quality.layer_reconciliation,
        quality.source_coverage,
        quality.load_delays,
        privacy.scan_sensitive,
        privacy.mask_sensitive,
    ),
    "Operations": (
        operations.run_log_append,
        operations.run_states,
        operations.job_health,
        operations.job_daily_stats,
        operations.failure_incidents,
        operations.failure_causes,
    ),
    "Streams": (
        price_streams.stream_price_ingest,
        price_streams.stream_vehicle_360,
        theft_streams.stream_latest_theft,
        quote_streams.stream_insurance_stats,
        quote_streams.stream_latest_offers,
        quote_streams.stream_quote_windows,
        quote_streams.stream_quote_enrichment,
        alerts.stream_run_alerts,
    ),
    "The lake": (
        upkeep.lake_tables,
        upkeep.query_lake,
        upkeep.compact_table,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
