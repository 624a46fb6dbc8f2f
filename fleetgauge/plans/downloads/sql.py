"""DuckDB SQL equivalents of the download jobs, built on the report queries."""

from fleetgauge.plans.reports import sql as reports
from fleetgauge.plans.sql import (
    MONTH_NAMES,
    SHORT_MONTH_NAMES,
    STOCK,
    month_label,
    snapshot_label,
)
from fleetgauge.plans.trucks.sql import TRUCK_EXTRACTS

_YEAR = "year(period)::varchar"
_MONTH = f"{MONTH_NAMES}[month(period)]"
_CAR_FUEL_ORDER = """['Øvrige drivmidler', 'Benzin', 'Diesel', 'Fossil', 'Plug-in-hybrid', 'El',
    'Drivmidler i alt']"""
_HEAVY_FUEL_ORDER = "['Total', 'Øvrige drivmidler', 'Diesel', 'Gas', 'El']"
_PERIOD_ORDER = "kind IN ('latest', 'forecast'), period"
_CAR_ORDER = f"{_PERIOD_ORDER}, list_position({_CAR_FUEL_ORDER}, fuel)"
_HEAVY_ORDER = f"segment, {_PERIOD_ORDER}, list_position({_HEAVY_FUEL_ORDER}, fuel)"
_COUNT_COLUMNS = {"drivmiddel": "fuel", "antal": "vehicles"}
_SHARE_COLUMNS = {"drivmiddel": "fuel", "andel": "share"}


def _sheet_sql(
    sheet_name: str, predicate: str, order_by: str, columns: dict[str, str]
) -> str:
    fields = ", ".join(
        f"""{{'col_no': {col_no}, 'header': '{header}',
            'label': if(typeof({expr}) IN ('VARCHAR', 'DATE'), ({expr})::varchar, NULL),
            'amount': if(typeof({expr}) IN ('VARCHAR', 'DATE'), NULL,
                try_cast(({expr})::varchar AS double))}}"""
        for col_no, (header, expr) in enumerate(columns.items(), start=1)
    )
    return f"""
    SELECT '{sheet_name}' AS sheet, line_no::int AS line_no, unnest([{fields}], recursive := true)
    FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS line_no FROM r WHERE {predicate})"""


def _download_sql(report_query: str, *sheet_queries: str) -> str:
    return (
        f"WITH r AS MATERIALIZED ({report_query}) {' UNION ALL '.join(sheet_queries)}"
    )


def _with_latest_periods(report_query: str, latest_stock_query: str) -> str:
    return f"""
    SELECT *, max(period) FILTER (kind = 'latest') OVER (PARTITION BY figure) AS latest,
        ({latest_stock_query}) AS latest_stock
    FROM ({report_query})"""


def _sentence_case_sql(expr: str) -> str:
    return f"replace(upper({expr}[1:1]) || lower({expr}[2:]), '_', ' ')"


def _point_title_sql(prefix: str) -> str:
    actual_title = (
        f"'{prefix}' || if(period = latest_stock, {month_label('period')}, {_YEAR})"
    )
    return (
        f"if(kind = 'forecast', 'Forventet ' || {_YEAR} || ' (KF25)', {actual_title})"
    )


_BUCKET_LABEL = f"if(kind = 'latest', {month_label('period')}, {_YEAR})"
_PARTIAL_YEAR_BUCKET_LABEL = f"""{_BUCKET_LABEL}
    || if(kind = 'year' AND year(period) = year(latest) AND month(latest) < 12, '*', '')"""


def _change_sheets_sql(
    year_header: str, month_header: str, fossil_label: str
) -> list[str]:
    source_expr = "if(kind = 'forecast', 'KF', 'DST')"
    point_columns = {
        "titel": _point_title_sql(""),
        "kilde": source_expr,
        "antal": "vehicles",
    }
    fuel_expr = f"if(fuel = 'Fossil', '{fossil_label}', fuel)"
    change_columns = {
        year_header: _YEAR,
        "drivmiddel": fuel_expr,
        "Antal": "vehicles",
        "udvikling": "net_change",
    }
    series_expr = f"if(kind = 'mean', (year(period) - 4) || '-' || {_YEAR} || ' (gennemsnit)', {_YEAR})"
    seasonal_columns = {
        year_header: series_expr,
        month_header: _MONTH,
        "drivmiddel": "fuel",
        "udvikling": "net_change",
    }
    return [
        _sheet_sql(
            "Figur 4", "figure = 'stock_vs_forecast'", _CAR_ORDER, point_columns
        ),
        _sheet_sql(
            "Figur 5", "figure = 'stock_ytd_change'", _CAR_ORDER, change_columns
        ),
        _sheet_sql(
            "Figur 6",
            "figure = 'seasonal_profile'",
            f"{series_expr}, fuel, period",
            seasonal_columns,
        ),
    ]


_LATEST_MONTH = f"SELECT max(period) FROM {STOCK}"

CAR_DOWNLOAD_TABLES = _download_sql(
    _with_latest_periods(reports.CAR_REPORT, _LATEST_MONTH),
    _sheet_sql(
        "Figur 1.1",
        "figure = 'registration_mix'",
        _CAR_ORDER,
        {"år": "label"} | _COUNT_COLUMNS,
    ),
    _sheet_sql(
        "Figur 1.2",
        "figure = 'used_import_mix'",
        _CAR_ORDER,
        {"år": _PARTIAL_YEAR_BUCKET_LABEL} | _COUNT_COLUMNS,
    ),
    _sheet_sql(
        "Figur 2.1",
        "figure = 'registration_mix'",
        _CAR_ORDER,
        {"år": "label"} | _SHARE_COLUMNS,
    ),
    _sheet_sql(
        "Figur 2.2",
        "figure = 'used_import_mix'",
        _CAR_ORDER,
        {"år": _PARTIAL_YEAR_BUCKET_LABEL} | _SHARE_COLUMNS,
    ),
    _sheet_sql(
        "Figur 3",
        "figure = 'year_end_stock'",
        _CAR_ORDER,
        {"år": "label"} | _COUNT_COLUMNS,
    ),
    *_change_sheets_sql("år", "måned", "Fossil biler"),
)

_VAN_REGISTRATION_COLUMNS = {
    "brug": "CASE brug WHEN '1000' THEN 'I alt' WHEN '1100' THEN 'I hus' ELSE 'I erh' END",
    "aar": "label",
}
_OPENING_STOCK_LABEL = f"""if(month(period) = 12, (year(period) + 1)::varchar,
    {_YEAR} || ' (' || {_MONTH} || ')')"""
_VAN_STOCK_FILTER = "figure = 'year_end_stock' AND brug = '1000'"

VAN_DOWNLOAD_TABLES = _download_sql(
    _with_latest_periods(reports.VAN_REPORT, _LATEST_MONTH),
    _sheet_sql(
        "Figur 1",
        "figure = 'registration_mix'",
        f"brug, {_CAR_ORDER}",
        _VAN_REGISTRATION_COLUMNS | _COUNT_COLUMNS,
    ),
    _sheet_sql(
        "Figur 2",
        "figure = 'registration_mix'",
        f"brug, {_CAR_ORDER}",
        _VAN_REGISTRATION_COLUMNS | _SHARE_COLUMNS,
    ),
    _sheet_sql(
        "Figur 3",
        _VAN_STOCK_FILTER,
        _CAR_ORDER,
        {"aar": _OPENING_STOCK_LABEL} | _COUNT_COLUMNS,
    ),
    *_change_sheets_sql("aar", "maaned", "Fossil varebiler"),
)


def _weight_class_sheets_sql(
    sheet_prefix: str, figure: str, year_expr: str
) -> list[str]:
    filter_prefix = f"figure = '{figure}' AND segment"
    columns = {"år": year_expr} | _COUNT_COLUMNS | _SHARE_COLUMNS
    return [
        _sheet_sql(
            f"{sheet_prefix} {weight_class}",
            f"{filter_prefix} = '{segment}'",
            _HEAVY_ORDER,
            columns,
        )
        for weight_class, segment in (
            ("samlet", "all"),
            ("lette", "lette"),
            ("tunge", "tunge"),
        )
    ]


def _body_type_sheet_sql(sheet_name: str, figure: str, year_expr: str) -> str:
    predicate = f"figure = '{figure}' AND segment NOT IN ('all', 'lette', 'tunge')"
    columns = (
        {"år": year_expr, "kassori": _sentence_case_sql("segment")}
        | _COUNT_COLUMNS
        | _SHARE_COLUMNS
    )
    return _sheet_sql(sheet_name, predicate, f"{_HEAVY_ORDER} DESC", columns)


_LATEST_TRUCK_STOCK_DATE = f"""
    SELECT max(as_of) FROM ({TRUCK_EXTRACTS})
    WHERE file_kind = 'stock' AND weight <> 'samlet' AND body_type = 'TOTAL'"""
_TRUCK_POINT_COLUMNS = {
    "kilde": "if(kind = 'forecast', 'KF', 'Bilstatistik')",
    "dato": _point_title_sql("Ultimo "),
    "antal": "vehicles",
}
_TRUCK_CHANGE_COLUMNS = {"år": _YEAR, "drivmiddel": "fuel", "antal": "net_change"}

TRUCK_DOWNLOAD_TABLES = _download_sql(
    _with_latest_periods(reports.TRUCK_REPORT, _LATEST_TRUCK_STOCK_DATE),
    *_weight_class_sheets_sql(
        "Figur 1 og 2", "truck_registration_mix", _PARTIAL_YEAR_BUCKET_LABEL
    ),
    *_weight_class_sheets_sql(
        "Figur 3", "truck_year_end_stock", snapshot_label("period")
    ),
    _body_type_sheet_sql("Figur 6", "truck_registration_mix", _BUCKET_LABEL),
    _body_type_sheet_sql("Figur 7", "truck_year_end_stock", snapshot_label("period")),
    _sheet_sql(
        "Figur 4", "figure = 'truck_vs_forecast'", _HEAVY_ORDER, _TRUCK_POINT_COLUMNS
    ),
    _sheet_sql(
        "Figur 5", "figure = 'truck_ytd_change'", _HEAVY_ORDER, _TRUCK_CHANGE_COLUMNS
    ),
)

_BUS_REGISTRATION_FILTER_PREFIX = "figure = 'bus_registration_mix' AND segment"
_BUS_STOCK_FILTER_PREFIX = "figure = 'bus_year_end_stock' AND segment"
_QUARTER_LABEL = (
    f"if(kind = 'latest', {_YEAR} || ' (' || quarter(period) || '. Kvt)', label)"
)
_LABELLED_COUNT_COLUMNS = {"år": "label"} | _COUNT_COLUMNS
_USAGE_COLUMNS = (
    {"ANVENDELSE": _sentence_case_sql("segment[5:]")}
    | _LABELLED_COUNT_COLUMNS
    | _SHARE_COLUMNS
)

BUS_DOWNLOAD_TABLES = _download_sql(
    reports.BUS_REPORT,
    _sheet_sql(
        "Figur 1",
        f"{_BUS_REGISTRATION_FILTER_PREFIX} = 'all' AND kind = 'year'",
        _HEAVY_ORDER,
        _LABELLED_COUNT_COLUMNS,
    ),
    _sheet_sql(
        "Figur 2",
        f"{_BUS_REGISTRATION_FILTER_PREFIX} = 'all'",
        _HEAVY_ORDER,
        {"år": _QUARTER_LABEL} | _SHARE_COLUMNS,
    ),
    _sheet_sql(
        "Figur 3",
        f"{_BUS_STOCK_FILTER_PREFIX} = 'all'",
        _HEAVY_ORDER,
        _LABELLED_COUNT_COLUMNS | _SHARE_COLUMNS,
    ),
    _sheet_sql(
        "Figur 4",
        f"{_BUS_REGISTRATION_FILTER_PREFIX} <> 'all'",
        f"{_HEAVY_ORDER} DESC",
        _USAGE_COLUMNS,
    ),
    _sheet_sql(
        "Figur 5",
        f"{_BUS_STOCK_FILTER_PREFIX} <> 'all'",
        f"{_HEAVY_ORDER} DESC",
        _USAGE_COLUMNS,
    ),
)

_MONTH_END_COLUMNS = {
    "Måned (ultimo)": f"{SHORT_MONTH_NAMES}[month(month_end)] || ' ' || year(month_end)"
}
_OUTLET_COLUMNS = {"Ladepunkter": "outlets", "Ladepunkter (udvikling)": "net_change"}
_POWER_CLASS_COLUMNS = {"Måned (dato format)": "month_end"} | {
    name: name for name in ("Normallader", "Hurtiglader", "Lynlader", "Uoplyst")
}
_CARS_PER_OUTLET_COLUMNS = {"Elbiler pr ladepunkt": "cars_per_outlet"}

CHARGER_DOWNLOAD_TABLES = _download_sql(
    reports.CHARGER_REPORT,
    _sheet_sql("Figur 1", "true", "month_end", _MONTH_END_COLUMNS | _OUTLET_COLUMNS),
    _sheet_sql(
        "Figur 2", "true", "month_end", _MONTH_END_COLUMNS | _POWER_CLASS_COLUMNS
    ),
    _sheet_sql(
        "Figur 3",
        "electric_cars IS NOT NULL",
        "month_end",
        _MONTH_END_COLUMNS | _CARS_PER_OUTLET_COLUMNS,
    ),
)
