"""Map each query that can be expressed in SQL to its reference SQL statement."""

from freshet.plans import (
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    gauges,
    gauges_sql,
    requests,
    requests_sql,
    weather,
    weather_sql,
)

BATCH_QUERIES = {
    weather.telemetry_load: weather_sql.LOADED_OBSERVATIONS,
    weather.telemetry_quarantine: weather_sql.UNREADABLE_ITEMS,
    weather.telemetry_quality_report: weather_sql.DELIVERY_QUALITY,
    weather.weather_history: weather_sql.THREE_DAY_HISTORY,
    weather.station_status: weather_sql.STATION_STATUS,
    weather.weather_cards: weather_sql.CONDITION_CARDS,
    weather.metric_series: weather_sql.CHART_SERIES,
    weather.history_point_counts: weather_sql.POINTS_PER_RANGE,
    weather.payload_metric_census: weather_sql.METRIC_CENSUS,
    weather.wind_rose: weather_sql.WIND_ROSE,
    weather.weather_daily_summary: weather_sql.DAILY_SUMMARY,
    weather.climate_trends: weather_sql.CLIMATE_TRENDS,
    weather.weather_service_cycle: requests_sql.STATION_RESPONSES,
    requests.request_validate: requests_sql.FORM_ERRORS,
    requests.request_preview: requests_sql.EXTRACT_PREVIEWS,
    requests.request_approval: requests_sql.CALL_OUTCOMES,
    requests.request_export_csv: requests_sql.EXTRACT_RECORDS,
    requests.request_status_merge: requests_sql.MERGED_STATUSES,
    gauges.feed_parse: gauges_sql.FEED_ENTRIES,
    gauges.feed_admission: gauges_sql.ADMISSIONS,
    gauges.feed_newest_two: gauges_sql.LATEST_TWO_ENTRIES,
    gauges.feed_first_entry: gauges_sql.FIRST_ENTRIES,
    gauges.feed_revisions: gauges_sql.REVISED_ENTRIES,
    gauges.feed_poll_health: gauges_sql.POLL_HEALTH,
    gauges.gauge_ingest: gauges_sql.EXTENDED_HISTORY,
    gauges.gauge_corrections_merge: gauges_sql.CORRECTED_HISTORY,
    gauges.gauge_csv_import: gauges_sql.CSV_RECORDS,
    gauges.gauge_file_report: gauges_sql.FILE_CONTENTS,
    gauges.gauge_csv_backfill: gauges_sql.BACKFILLED_READINGS,
    gauges.gauge_clean: gauges_sql.CLEAN_READINGS,
    gauges.gauge_dataset_summary: gauges_sql.DATASET_SUMMARY,
    gauges.gauge_series_profile: gauges_sql.SERIES_PROFILES,
    gauges.gauge_gaps: gauges_sql.GAPS,
    gauges.gauge_stuck_sensors: gauges_sql.FLATLINED_LEVELS,
    gauges.gauge_alert_levels: gauges_sql.ALERT_LEVELS,
    gauges.flood_snapshot: gauges_sql.FLOOD_SNAPSHOT,
    gauges.flood_episodes: gauges_sql.FLOOD_EPISODES,
    gauges.monsoon_rain_summary: gauges_sql.SEASON_SUMMARY,
    gauges.rain_response: gauges_sql.RAIN_RESPONSE,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.level_features: features_sql.LEVEL_FEATURE_ROWS,
    features.rain_features: features_sql.RAIN_FEATURE_ROWS,
    features.flag_features: features_sql.FLAG_FEATURE_ROWS,
    features.feature_refresh: features_sql.REFRESHED_FEATURES,
    features.forecast_context: features_sql.LATEST_FEATURES,
    features.scaler_fit: features_sql.FITTED_SCALERS,
    features.features_standardized: features_sql.STANDARDIZED_FEATURES,
    features.training_sequences: features_sql.SAMPLE_CHECKSUMS,
    features.chrono_split: features_sql.SPLIT_SAMPLES,
    forecasts.river_status: forecasts_sql.RIVER_STATUS,
    forecasts.river_report: forecasts_sql.RIVER_REPORT,
    forecasts.forecast_due: forecasts_sql.DUE_FORECASTS,
    forecasts.forecast_publish: forecasts_sql.FORECAST_FILE,
    forecasts.forecast_current: forecasts_sql.CURRENT_FORECASTS,
    forecasts.forecast_summary: forecasts_sql.RUN_SUMMARIES,
    forecasts.flood_early_warning: forecasts_sql.EARLY_WARNINGS,
    forecasts.forecast_accuracy: forecasts_sql.FORECAST_ACCURACY,
    forecasts.forecast_alert_outcomes: forecasts_sql.ALERT_OUTCOMES,
    forecasts.flood_warning_leads: forecasts_sql.WARNING_LEADS,
    forecasts.forecast_bands: forecasts_sql.FORECAST_BANDS,
}
