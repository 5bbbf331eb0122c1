"""Registry of analyses that can be run by name for any date and published as tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from farelane.models import (
    clocks,
    day_types,
    device_faults,
    device_routes,
    forecasts,
    route_clusters,
    timetables,
)
from farelane.models.late_arrivals import estimate_unreceived_validations
from farelane.operators import activity
from farelane.operators.filters import operating_events
from farelane.operators.staleness import recompute_stale
from farelane.plans import (
    catalog,
    estimates,
    fleet,
    integrity,
    regularity,
    riders,
    runs,
    services,
    validations,
    versions,
)
from farelane.sources.inputs import Inputs
from farelane.sources.tables import Target, publish_table
from farelane.sources.workbooks import profile_columns, read_sheets
from farelane.workspace import materialize

# Maps each plan argument name to a function that resolves it from the inputs and the run date.
_ARGUMENT_PROVIDERS: dict[str, Callable[[Inputs, dt.date], object]] = {
    "events": lambda inputs, _: inputs.events(),
    "operating": lambda inputs, _: operating_events(inputs.events()),
    "received": lambda inputs, _: inputs.received_events(),
    "routes": lambda inputs, _: inputs.routes(),
    "companies": lambda inputs, _: inputs.companies(),
    "associations": lambda inputs, _: inputs.associations(),
    "holidays": lambda inputs, _: inputs.holidays(),
    "stamps": lambda inputs, _: inputs.refresh_stamps(),
    "sheets": lambda inputs, _: materialize(read_sheets(inputs.workbooks())),
    "date": lambda _, as_of: as_of,
}

# Maps each analysis name to its plan function and argument names.
ANALYSES: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "abnormal_route_days": (validations.abnormal_route_days, ("events",)),
    "approx_delay_quantiles": (estimates.approx_delay_quantiles, ("received",)),
    "approx_heavy_cards": (estimates.approx_heavy_cards, ("events",)),
    "approx_route_devices": (estimates.approx_route_devices, ("events", "date")),
    "attribute_missing_routes": (
        device_routes.attribute_missing_routes,
        ("events", "routes"),
    ),
    "card_journeys": (riders.card_journeys, ("events",)),
    "catalog_faults": (
        catalog.catalog_faults,
        ("events", "routes", "companies", "associations"),
    ),
    "catalog_version_changes": (versions.catalog_version_changes, ("sheets",)),
    "classify_day_types": (day_types.classify_day_types, ("events", "date")),
    "cluster_route_profiles": (route_clusters.cluster_route_profiles, ("events",)),
    "daily_activity": (activity.daily_activity, ("operating",)),
    "daily_mean_devices": (regularity.daily_mean_devices, ("events", "date")),
    "daily_services_missed": (services.daily_services_missed, ("received",)),
    "device_runs": (runs.device_runs, ("events",)),
    "device_service_streaks": (fleet.device_service_streaks, ("events",)),
    "devices_across_companies": (fleet.devices_across_companies, ("events", "routes")),
    "distinct_events": (activity.distinct_events, ("operating",)),
    "estimate_unreceived_validations": (estimate_unreceived_validations, ("received",)),
    "event_key_conflicts": (integrity.event_key_conflicts, ("events",)),
    "fare_totals": (validations.fare_totals, ("events",)),
    "fleet_pools": (fleet.fleet_pools, ("events", "routes", "date")),
    "fleet_turnover": (fleet.fleet_turnover, ("events", "date")),
    "forecast_hourly_fleet": (forecasts.forecast_hourly_fleet, ("events", "date")),
    "forecast_route_validations": (
        forecasts.forecast_route_validations,
        ("events", "date"),
    ),
    "hourly_demand_profile": (validations.hourly_demand_profile, ("events",)),
    "hourly_fleet_by_trunk": (services.hourly_fleet_by_trunk, ("events", "routes")),
    "hourly_fleet_vs_usual": (
        services.hourly_fleet_vs_usual,
        ("events", "routes", "date"),
    ),
    "idle_routes": (catalog.idle_routes, ("events", "routes", "date")),
    "infer_route_timetables": (
        timetables.infer_route_timetables,
        ("events", "routes", "date"),
    ),
    "infer_workbook_schema": (profile_columns, ("sheets",)),
    "observed_days": (regularity.observed_days, ("events",)),
    "peak_concurrent_fleet": (runs.peak_concurrent_fleet, ("events",)),
    "predict_device_routes": (
        device_routes.predict_device_routes,
        ("events", "routes", "date"),
    ),
    "recompute_stale_periods": (recompute_stale, ("events", "stamps", "date")),
    "regularity_history": (regularity.regularity_history, ("events", "date")),
    "regularity_restatement": (regularity.regularity_restatement, ("received",)),
    "regularity_rollup": (
        regularity.regularity_rollup,
        ("events", "routes", "companies", "associations", "date"),
    ),
    "regularity_shortfall": (regularity.regularity_shortfall, ("events", "date")),
    "regularity_wide": (regularity.regularity_wide, ("events", "date")),
    "regularity_without_holidays": (
        regularity.regularity_without_holidays,
        ("events", "holidays", "date"),
    ),
    "repair_device_clocks": (clocks.repair_device_clocks, ("received",)),
    "resend_inflation": (integrity.resend_inflation, ("events",)),
    "rolling_route_fleet": (fleet.rolling_route_fleet, ("events",)),
    "route_headways": (runs.route_headways, ("events",)),
    "route_transfer_rank": (riders.route_transfer_rank, ("events",)),
    "route_transfers": (riders.route_transfers, ("events",)),
    "route_trunk_history": (versions.route_trunk_history, ("sheets",)),
    "score_faulty_devices": (device_faults.score_faulty_devices, ("received",)),
    "sequence_gaps": (integrity.sequence_gaps, ("events",)),
    "service_gaps": (runs.service_gaps, ("events",)),
    "shared_route_split": (fleet.shared_route_split, ("events", "routes")),
    "timetable_adherence": (
        timetables.timetable_adherence,
        ("events", "routes", "date"),
    ),
    "top_routes_per_company": (
        validations.top_routes_per_company,
        ("events", "routes"),
    ),
    "uncatalogued_traffic": (catalog.uncatalogued_traffic, ("events", "routes")),
    "validation_month_matrix": (
        validations.validation_month_matrix,
        ("events", "date"),
    ),
    "validation_rollup": (
        validations.validation_rollup,
        ("events", "routes", "companies", "associations"),
    ),
    "validations_by_catalog_version": (
        versions.validations_by_catalog_version,
        ("events", "sheets"),
    ),
    "validations_per_device_hour": (
        validations.validations_per_device_hour,
        ("events",),
    ),
    "vehicle_groups": (fleet.vehicle_groups, ("events",)),
    "weekly_validation_change": (
        validations.weekly_validation_change,
        ("events", "date"),
    ),
    "workbook_audit": (versions.workbook_audit, ("sheets",)),
}


def run_analysis(name: str, inputs: Inputs, as_of: dt.date) -> DataFrame:
    """Run the analysis `name` and return its result. Models are trained on the days before `as_of`."""
    plan, arg_names = ANALYSES[name]
    return plan(
        *(_ARGUMENT_PROVIDERS[arg_name](inputs, as_of) for arg_name in arg_names)
    )


def publish_analysis(
    name: str, inputs: Inputs, as_of: dt.date, target: Target
) -> DataFrame:
    """Publish the analysis `name`, keeping its previous result as a backup."""
    return publish_table(run_analysis(name, inputs, as_of), target)
