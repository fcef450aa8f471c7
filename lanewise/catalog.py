"""Job registry, grouped by area. A job takes a session and a data directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lanewise.analytics import (
    conditions,
    correlations,
    delays,
    locations,
    seasonality,
    series,
    trends,
)
from lanewise.models import (
    congestion,
    faulty_sensors,
    incident_risk,
    regimes,
    speed_density,
    travel_time,
    volume_forecast,
)
from lanewise.plans import full_run
from lanewise.quality import (
    drift,
    feed_repair,
    missing,
    outliers,
    stable_ranges,
    stuck_sensors,
)
from lanewise.reports import export, profiles, volumes
from lanewise.streaming import (
    alerts,
    episodes,
    feed_matching,
    ingest,
    monitoring,
    notices,
    replay,
    report_refresh,
    store,
    upserts,
    warehouse_load,
    windows,
)
from lanewise.warehouse import (
    backfill,
    database_load,
    deliveries,
    dimensions,
    history,
    integrity,
    loads,
    transfer,
)

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "warehouse": (
        deliveries.csv_ingest,
        dimensions.load_dimensions,
        dimensions.merge_time_dimension,
        dimensions.merge_location_dimension,
        loads.build_warehouse,
        loads.load_fact_table,
        loads.fact_load_rejects,
        loads.incremental_warehouse_load,
        backfill.replace_restated_days,
        integrity.star_integrity_audit,
        integrity.repair_repeated_loads,
        transfer.database_table_transfer,
        database_load.database_warehouse_load,
        history.unified_reading_history,
    ),
    "reports": (
        export.traffic_report_export,
        volumes.volume_by_weather,
        volumes.volume_by_peak,
        volumes.volume_by_congestion,
        volumes.weather_congestion_crosstab,
        volumes.mean_volume_by_hour,
        volumes.volume_cube,
        profiles.report_null_profile,
        profiles.report_clean_rows,
        profiles.report_row_frequency,
        profiles.preview_complete_facts,
    ),
    "streaming": (
        replay.publish_replay_files,
        ingest.stream_sensor_ingest,
        ingest.legacy_stream_normalize,
        ingest.stream_quarantine,
        store.stream_store_append,
        store.stream_append_with_restart,
        store.stream_database_append,
        upserts.stream_dedup_readings,
        upserts.stream_drop_resends,
        upserts.stream_upsert_store,
        upserts.stream_latest_state,
        alerts.stream_low_speed_alerts,
        alerts.stream_speed_anomalies,
        alerts.stream_alert_conditions,
        episodes.stream_congestion_episodes,
        notices.stream_alert_throttle,
        windows.stream_hourly_location_stats,
        windows.stream_sliding_road_speed,
        windows.stream_speed_quantiles,
        monitoring.stream_batch_log,
        monitoring.stream_quality_by_hour,
        monitoring.stream_field_census,
        monitoring.stream_silent_locations,
        feed_matching.stream_feed_matching,
        report_refresh.stream_report_refresh,
        warehouse_load.stream_warehouse_load,
    ),
    "quality": (
        missing.fill_missing_metrics,
        outliers.metric_quartiles_approx,
        outliers.remove_outliers_approx,
        outliers.remove_outliers_one_pass,
        outliers.remove_outliers_exact,
        outliers.cleaned_row_frequency,
        outliers.location_outlier_flags,
        stable_ranges.remove_outliers_until_stable,
        stuck_sensors.stuck_sensor_runs,
        feed_repair.quarantine_repair,
        feed_repair.store_reconciliation,
        drift.delivery_drift_check,
    ),
    "analytics": (
        locations.daily_location_summary,
        locations.top_congested_locations,
        locations.emission_hotspots,
        locations.travel_time_reliability,
        conditions.weekly_traffic_profile,
        conditions.speed_density_curve,
        conditions.incident_impact,
        conditions.congestion_transitions,
        correlations.metric_correlations,
        trends.daily_volume_trend,
        trends.active_locations_approx,
        series.busiest_hour_by_location,
        series.resample_speed_series,
        series.incident_recovery_times,
        seasonality.seasonally_adjusted_volume,
        delays.vehicle_delay_hours,
    ),
    "models": (
        congestion.congestion_classifier,
        congestion.stream_congestion_scoring,
        travel_time.travel_time_regression,
        volume_forecast.volume_forecast,
        incident_risk.incident_risk_model,
        speed_density.speed_density_fit,
        regimes.traffic_regime_clusters,
        faulty_sensors.faulty_sensor_detection,
    ),
    "plans": (full_run.run_all_jobs,),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}
