"""Registry of batch jobs, grouped by subject. Each job is registered under its function name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetgauge.plans.buses import figures as buses
from fleetgauge.plans.buses import load as bus_extracts
from fleetgauge.plans.chargers import exports
from fleetgauge.plans.chargers import figures as chargers
from fleetgauge.plans.chargers.workbooks import charger_workbook_extracts
from fleetgauge.plans.cubes import load, quality, revisions
from fleetgauge.plans.deliveries import catalog, downloads, gaps, headers, inbox, store
from fleetgauge.plans.downloads.chargers import charger_download_tables
from fleetgauge.plans.downloads.heavy import bus_download_tables, truck_download_tables
from fleetgauge.plans.downloads.vehicles import car_download_tables, van_download_tables
from fleetgauge.plans.imports import figures as imports
from fleetgauge.plans.imports import load as import_extracts
from fleetgauge.plans.models import curves, forecast, peers
from fleetgauge.plans.projections import figures as projections
from fleetgauge.plans.projections import files, review
from fleetgauge.plans.rail import documents, history, rates, workbooks
from fleetgauge.plans.rail import figures as rail
from fleetgauge.plans.refresh import current, log, monthly, rebuild, staleness
from fleetgauge.plans.registrations import download, mix, sales, shares
from fleetgauge.plans.reports.chargers import charger_report
from fleetgauge.plans.reports.headlines import national_headlines
from fleetgauge.plans.reports.heavy import bus_report, truck_report
from fleetgauge.plans.reports.projections import projection_report
from fleetgauge.plans.reports.rail import (
    rail_download_table,
    rail_report,
    workbook_rail_report,
)
from fleetgauge.plans.reports.vehicles import car_report, van_report
from fleetgauge.plans.stock import changes, comparisons, forecasts, snapshots
from fleetgauge.plans.trucks import figures as trucks
from fleetgauge.plans.trucks import load as truck_extracts

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, tuple[Job, ...]] = {
    "Reports": (
        car_report,
        van_report,
        national_headlines,
        truck_report,
        bus_report,
        charger_report,
        projection_report,
        rail_report,
        workbook_rail_report,
    ),
    "Downloads": (
        car_download_tables,
        van_download_tables,
        truck_download_tables,
        bus_download_tables,
        charger_download_tables,
        rail_download_table,
    ),
    "Refresh": (
        current.refresh_from_sources,
        monthly.monthly_report_update,
        rebuild.report_refresh,
        staleness.stale_reports,
        staleness.report_period_context,
        log.run_log_compact,
    ),
    "Deliveries": (
        inbox.workbook_decode,
        store.workbook_inbox_merge,
        gaps.delivery_gaps,
        catalog.file_catalog,
        headers.header_inventory,
        downloads.pdf_download_manifest,
    ),
    "Cubes": (
        load.stock_cube_load,
        revisions.cube_revision_merge,
        revisions.revision_impact,
        quality.cube_total_check,
        quality.series_coverage,
        quality.period_calendar,
        quality.stock_flow_balance,
    ),
    "Registrations": (
        mix.registration_mix,
        mix.registration_headlines,
        mix.registration_quarter_totals,
        download.registration_download_table,
        shares.van_usage_shares,
        shares.record_electric_month,
        shares.electric_share_by_year,
        sales.car_total_sales_mix,
        sales.peak_sales_year,
    ),
    "Used imports": (
        import_extracts.used_import_extracts,
        imports.used_import_mix,
        imports.used_import_headlines,
    ),
    "Stock": (
        snapshots.year_end_stock,
        snapshots.van_stock_shares,
        snapshots.stock_growth_since_base,
        snapshots.headline_figures_text,
        changes.stock_ytd_change,
        changes.fastest_growth_year,
        changes.seasonal_profile,
        changes.monthly_net_additions,
        changes.months_below_prior_year,
        changes.stock_change_records,
        forecasts.stock_vs_forecast,
        forecasts.year_end_outlook,
        forecasts.growth_curve_tracking,
        comparisons.electric_stock_histogram,
        comparisons.electric_share_quantiles,
        comparisons.municipality_scorecard,
    ),
    "Trucks": (
        truck_extracts.truck_extracts,
        truck_extracts.truck_total_check,
        trucks.truck_registration_mix,
        trucks.truck_year_end_stock,
        trucks.truck_stock_history,
        trucks.truck_ytd_change,
        trucks.truck_vs_forecast,
        trucks.truck_headlines,
        trucks.truck_body_type_table,
    ),
    "Buses": (
        bus_extracts.bus_stock_extracts,
        bus_extracts.bus_registration_extracts,
        buses.bus_registration_mix,
        buses.bus_year_end_stock,
        buses.bus_headlines,
    ),
    "Chargers": (
        charger_workbook_extracts,
        exports.charger_splice,
        chargers.charger_capacity_mix,
        chargers.charger_headlines,
        chargers.charger_average_growth,
        chargers.charger_site_estimates,
        chargers.cars_per_outlet,
        chargers.cars_per_outlet_trend,
    ),
    "Projections": (
        files.projection_files_load,
        projections.projection_chart_series,
        projections.emission_reduction,
        review.projection_edition_review,
    ),
    "Rail": (
        workbooks.rail_sheet_tables,
        documents.punctuality_text_rows,
        documents.reliability_page_rows,
        history.rail_punctuality_etl,
        history.rail_reliability_etl,
        rates.rail_rates_export,
        rail.rail_target_breaches,
        rail.rail_reliability_recent,
        rail.rail_reliability_rolling,
    ),
    "Models": (
        curves.growth_curve_fit,
        curves.adoption_curve_fit,
        curves.registration_seasonal_factors,
        peers.district_fuel_clusters,
        forecast.electric_registration_forecast,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
