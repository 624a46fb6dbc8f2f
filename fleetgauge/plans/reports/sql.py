"""Report results in DuckDB SQL. National figures reuse the local queries with a constant key."""

from fleetgauge.plans.buses import sql as buses
from fleetgauge.plans.chargers.sql import OUTLETS
from fleetgauge.plans.imports.sql import USED_CARS, import_mix_sql
from fleetgauge.plans.projections.sql import VALID_PROJECTIONS
from fleetgauge.plans.rail import sql as rail
from fleetgauge.plans.registrations.sql import (
    CAR_TOTAL_SALES_MIX,
    RECORD_ELECTRIC_MONTH,
    REGISTRATION_HEADLINES,
    VAN_USAGE_SHARES,
    peak_sales_year_sql,
    fuel_mix_sql,
)
from fleetgauge.plans.sql import (
    IS_CAR,
    IS_ELECTRIC_CAR,
    REGISTRATIONS,
    SHORT_MONTH_NAMES,
    STOCK,
    electric_headlines,
    electric_stock_headlines,
    year_start,
    pct,
    round_ratio,
)
from fleetgauge.plans.stock import sql as stock
from fleetgauge.plans.trucks import sql as trucks

_COUNTRY = "'all'"
_TEXT_COLUMNS = ("biltype", "brug", "segment", "kind", "fuel", "scope", "label")


def _union_figures_sql(columns: str, **figures: str) -> str:
    names = columns.split(", ")
    select_exprs = (
        f"coalesce({n}, '-') AS {n}" if n in _TEXT_COLUMNS else n for n in names
    )
    queries = (
        f"SELECT '{name}' AS figure, * FROM {source}"
        for name, source in figures.items()
    )
    return f"SELECT figure, {', '.join(select_exprs)} FROM ({' UNION ALL BY NAME '.join(queries)})"


_VEHICLE_COLUMNS = (
    "kind, period, fuel, label, vehicles::double AS vehicles, share, net_change, gap"
)

CAR_REPORT = _union_figures_sql(
    _VEHICLE_COLUMNS,
    registration_mix=f"({fuel_mix_sql(_COUNTRY)}) WHERE {IS_CAR}",
    used_import_mix=f"({import_mix_sql(_COUNTRY)})",
    car_total_sales_mix=f"({CAR_TOTAL_SALES_MIX})",
    year_end_stock=f"({stock.year_end_mix(_COUNTRY)}) WHERE {IS_CAR}",
    stock_vs_forecast=f"({stock.electric_vs_forecast(_COUNTRY)}) WHERE type_navn = 'Personbiler'",
    stock_ytd_change=f"({stock.change_since_december(_COUNTRY)}) WHERE biltype = '4000101002'",
    seasonal_profile=f"({stock.seasonal_additions(_COUNTRY)}) WHERE biltype = '4000101002'",
)

_IS_VAN = "biltype = '4000102000' AND brug IN ('1000', '1100', '1200')"

_LIGHT_TRUCKS = f"""(
    SELECT 'year' AS kind, period, 'El' AS fuel, (
        SELECT coalesce(sum(vehicles), 0) FROM ({trucks.TRUCK_EXTRACTS}) t
        WHERE file_kind = 'registrations' AND weight = 'lette' AND body_type = 'TOTAL'
            AND t.fuel = 'El' AND year(as_of) = year(period)) AS vehicles
    FROM (SELECT {year_start("max(period)")} AS period FROM {REGISTRATIONS})
)"""

VAN_REPORT = _union_figures_sql(
    f"brug, {_VEHICLE_COLUMNS}",
    registration_mix=f"({fuel_mix_sql(_COUNTRY)}) WHERE {_IS_VAN} AND year(period) >= 2020",
    year_end_stock=f"({stock.year_end_mix(_COUNTRY)}) WHERE {_IS_VAN}",
    stock_vs_forecast=f"({stock.electric_vs_forecast(_COUNTRY)}) WHERE type_navn = 'Varebiler'",
    stock_ytd_change=f"({stock.change_since_december(_COUNTRY)}) WHERE biltype = '4000102000'",
    seasonal_profile=f"({stock.seasonal_additions(_COUNTRY)}) WHERE biltype = '4000102000'",
    light_trucks=_LIGHT_TRUCKS,
)

TRUCK_REPORT = _union_figures_sql(
    "segment, kind, period, fuel, vehicles::double AS vehicles, share, net_change, gap",
    truck_registration_mix=f"({trucks.new_truck_mix(_COUNTRY)})",
    truck_year_end_stock=f"({trucks.truck_stock_mix(_COUNTRY)})",
    truck_vs_forecast=f"({trucks.TRUCK_VS_FORECAST})",
    truck_ytd_change=f"({trucks.truck_change_since_december(_COUNTRY)})",
)

BUS_REPORT = _union_figures_sql(
    "segment, kind, period, fuel, label, vehicles, share",
    bus_registration_mix=f"({buses.bus_registration_mix_sql(_COUNTRY)})",
    bus_year_end_stock=f"({buses.bus_stock_mix_sql(_COUNTRY)})",
)


def _national_cube_sql(cube: str) -> str:
    return f"""(
        SELECT 0 AS distrikt, '000' AS omraade, biltype, brug, driv, tid,
            sum(indhold)::bigint AS indhold
        FROM {cube} GROUP BY ALL
    )"""


def _facts_sql(query: str, keys: str, undated: str = "", **dated: str) -> str:
    """Unpivot the ``query`` columns named in ``undated`` and ``dated`` to one row per measure."""
    selects = (
        f"SELECT {keys}, '{name}' AS measure, {date}::date AS period, {name}::double AS value FROM f"
        for name, date in (dict.fromkeys(undated.split(), "NULL") | dated).items()
    )
    return f"(WITH f AS ({query}) {' UNION ALL '.join(selects)})"


def _electric_facts_sql(counts: str, date_col: str, base_year: int) -> str:
    query = electric_headlines(counts, date_col, base_year, _COUNTRY)
    return _facts_sql(query, "scope", "total electric electric_share")


_IMPORT_GROWTH = f"""
WITH used AS {USED_CARS}, y AS (
    SELECT year(date_from) AS aar, sum(vehicles) AS total FROM used GROUP BY ALL
)
SELECT y.*, {pct("y.total - earlier.total", "earlier.total")} AS growth_pct
FROM y LEFT JOIN y earlier ON earlier.aar = y.aar - 1
WHERE make_date(y.aar, 12, 1) <= (SELECT max(date_from) FROM used)
"""
_ALL_BUSES = f"(SELECT * REPLACE (0 AS sender_id) FROM {buses.REGULAR_BUS_STOCK})"


def _map_measures_to_date(date_expr: str, measures: str) -> dict[str, str]:
    return dict.fromkeys(measures.split(), date_expr)


NATIONAL_HEADLINES = f"""
WITH stock_cube AS {_national_cube_sql(STOCK)}, registration_cube AS {_national_cube_sql(REGISTRATIONS)}
""" + _union_figures_sql(
    "biltype, brug, segment, fuel, scope, measure, period, value",
    registration_headlines=_facts_sql(
        REGISTRATION_HEADLINES,
        "biltype, brug, scope",
        "total electric electric_share fossil_share",
    ),
    record_electric_month=_facts_sql(
        RECORD_ELECTRIC_MONTH, "biltype, brug", share="period"
    ),
    stock_growth_since_base=_facts_sql(
        stock.STOCK_GROWTH_SINCE_BASE,
        "biltype, brug",
        "base_vehicles latest_vehicles growth_pct electric_share",
    ),
    fastest_growth_year=_facts_sql(
        stock.FASTEST_GROWTH_YEAR, "biltype, fuel", "fastest_year fastest_change"
    ),
    months_below_prior_year=_facts_sql(
        stock.MONTHS_BELOW_PRIOR_YEAR, "biltype, fuel", "months_compared months_below"
    ),
    stock_change_records=_facts_sql(
        stock.STOCK_CHANGE_RECORDS,
        "biltype, fuel",
        lowest_change="lowest_period",
        highest_change="highest_period",
    ),
    peak_sales_year=_facts_sql(
        peak_sales_year_sql(_COUNTRY),
        "distrikt",
        "peak_year peak_total last_year_total",
    ),
    used_imports=_electric_facts_sql(USED_CARS, "date_from", 2019),
    trucks=_facts_sql(
        trucks.truck_key_figures(_COUNTRY),
        "sender_id",
        "electric_change new_total new_electric new_electric_last_year",
        **_map_measures_to_date("as_of", "stock electric electric_share light_share"),
    ),
    new_buses=_electric_facts_sql(buses.ORDINARY_REGISTRATIONS, "period", 2021),
    bus_stock=_facts_sql(
        electric_stock_headlines(_ALL_BUSES, "sender_id", 2020),
        "scope",
        **_map_measures_to_date("as_of", "total electric electric_share"),
    ),
    new_trucks=_facts_sql(
        trucks.NEW_TRUCK_HEADLINES, "segment, scope", "total electric electric_share"
    ),
    truck_stock=_facts_sql(
        trucks.TRUCK_STOCK_HEADLINES,
        "segment, scope",
        **_map_measures_to_date(
            "as_of", "total electric electric_share share_of_electric"
        ),
    ),
    used_import_growth=_facts_sql(
        _IMPORT_GROWTH,
        "aar",
        **_map_measures_to_date("make_date(aar, 1, 1)", "total growth_pct"),
    ),
    van_usage_shares=_facts_sql(
        VAN_USAGE_SHARES,
        "distrikt",
        **_map_measures_to_date(
            "make_date(aar, 1, 1)",
            "business business_share household_electric_share business_electric_share",
        ),
    ),
    van_stock_shares=_facts_sql(
        stock.VAN_STOCK_SHARES,
        "brug",
        **_map_measures_to_date("period", "usage_share electric_share fossil_share"),
    ),
)

CHARGER_REPORT = f"""
WITH m AS (
    SELECT period, sum(n)::bigint AS outlets,
        (sum(n) FILTER (power_class = 'Normallader'))::bigint AS normallader,
        (sum(n) FILTER (power_class = 'Hurtiglader'))::bigint AS hurtiglader,
        (sum(n) FILTER (power_class = 'Lynlader'))::bigint AS lynlader,
        (sum(n) FILTER (power_class = 'Uoplyst'))::bigint AS uoplyst
    FROM {OUTLETS} WHERE year(period) >= 2020 GROUP BY period
), cars AS (
    SELECT period, sum(indhold)::bigint AS electric_cars FROM {STOCK} WHERE {IS_ELECTRIC_CAR}
    GROUP BY period
)
SELECT last_day(m.period) AS month_end, m.* EXCLUDE (period), m.outlets - p.outlets AS net_change,
    electric_cars, {round_ratio("electric_cars", "m.outlets", 2)} AS cars_per_outlet
FROM m LEFT JOIN cars USING (period) LEFT JOIN m p ON p.period = m.period - INTERVAL 1 MONTH
"""

PROJECTION_REPORT = f"""
WITH lines AS (
    SELECT replace(file_name, '_kf25.csv', '') AS figure, type_navn AS panel,
        regexp_replace(trim(CASE drivmiddel WHEN 'Total' THEN 'Drivmidler i alt'
            WHEN 'Øvrige' THEN 'Oevrige' ELSE drivmiddel END, ' '), ' +', ' ', 'g') AS series,
        aar, sum(vaerdi) AS amount
    FROM {VALID_PROJECTIONS}
    WHERE file_name IN ('bestand_kf25.csv', 'salg_kf25.csv')
        AND (underkat IS DISTINCT FROM 'Total' OR series <> 'Drivmidler i alt')
    GROUP BY ALL
    UNION ALL
    SELECT if(type_navn = 'Total', 'sektor_total', 'sektor_type'), sektor, type_navn, aar,
        sum(vaerdi) / 1000000
    FROM {VALID_PROJECTIONS}
    WHERE file_name = 'udledninger_kf25.csv'
        AND NOT contains(type_navn, 'defineret') AND NOT contains(type_navn, 'definieret')
    GROUP BY ALL
)
FROM lines WHERE panel IS NOT NULL AND series IS NOT NULL
"""


def _rail_figures_sql(rates: str) -> str:
    return f"""
    WITH {rail.punctuality_month_ctes(rates)}, actual AS (
        SELECT p.*, a.aar::bigint - p.aar AS age, a.month_no = p.month_no AS is_same_month
        FROM p JOIN anchors a USING (operator_id) WHERE nth = 1 AND type_navn = 'Kundepunktlighed'
    )
    SELECT 'last_12' AS figure, p.* FROM p JOIN anchors USING (operator_id, aar, month_no)
    WHERE nth <= 12 AND type_navn IN ('Kundepunktlighed', 'Kontraktkrav')
    UNION ALL
    SELECT 'year_overlay', * EXCLUDE (age, is_same_month) FROM actual WHERE age BETWEEN 0 AND 3
    UNION ALL
    SELECT 'same_month', * EXCLUDE (age, is_same_month) FROM actual
    WHERE age BETWEEN 0 AND 10 AND is_same_month
    """


RAIL_REPORT = _rail_figures_sql("rail_rates")

RAIL_DOWNLOAD_TABLE = f"""
SELECT operator_id,
    row_number() OVER (PARTITION BY operator_id ORDER BY tog_type, type_navn, aar, month_no)::int
        AS line_no,
    type_navn, aar, {SHORT_MONTH_NAMES}[month_no] AS maaned, pct, tog_type,
    maaned || ' ' || aar AS aar_md
FROM ({RAIL_REPORT}) WHERE figure = 'last_12' AND contains(tog_type, 'fjern_og_regionaltog')
"""

WORKBOOK_RAIL_REPORT = _rail_figures_sql(f"""(
    SELECT sender_id AS operator_id, 'punktlighed' AS dataset, tog_type, type_navn, aar, maaned,
        pct AS vaerdi
    FROM ({rail.RAIL_PUNCTUALITY_ETL})
)""")
