"""DuckDB SQL equivalents of the truck jobs."""

from fleetgauge.plans.deliveries.sql import FILE_CATALOG, column_name
from fleetgauge.plans.projections.sql import PROJECTED_ELECTRIC
from fleetgauge.plans.sql import (
    FILE_KEY,
    NON_EMPTY_CELLS,
    SHEET_KEY,
    parse_count,
    electric_headlines,
    electric_stock_headlines,
    with_year_buckets,
    pct,
    round_pct,
)

TRUCK_EXTRACTS = f"""
WITH c AS (FROM {NON_EMPTY_CELLS} WHERE folder = 'Lastbil'), headers AS (
    SELECT {SHEET_KEY}, col_no, {column_name("cell")} AS body_type FROM c WHERE row_no = 10
), fuel_columns AS (
    SELECT {SHEET_KEY}, min(col_no) AS col_no FROM headers WHERE body_type = 'DRIVKRAFT'
    GROUP BY ALL
), labels AS (
    SELECT {SHEET_KEY}, row_no,
        CASE WHEN regexp_extract(cell, 'PHEV|El') = 'El' THEN 'El'
            WHEN cell = 'Total for rapport' THEN 'Total'
            WHEN cell IN ('Diesel', 'Gas') THEN cell ELSE 'Øvrige drivmidler' END AS fuel
    FROM c JOIN fuel_columns USING ({SHEET_KEY}, col_no) WHERE row_no > 10
)
SELECT sender_id, file_kind, weight, date_from, as_of, body_type, fuel,
    sum({parse_count("cell")})::bigint AS vehicles
FROM labels JOIN headers USING ({SHEET_KEY}) JOIN ({FILE_CATALOG}) USING ({FILE_KEY})
LEFT JOIN c USING ({SHEET_KEY}, row_no, col_no)
WHERE body_type NOT IN ('NR_', 'DRIVKRAFT') AND file_kind IN ('stock', 'registrations')
    AND date_from IS NOT NULL AND as_of IS NOT NULL
GROUP BY ALL
"""

_FUEL_DETAILS = (
    f"(FROM ({TRUCK_EXTRACTS}) WHERE weight IN ('lette', 'tunge') AND fuel <> 'Total')"
)

_SEGMENTS = """(
    SELECT *, unnest(['all', weight]) AS segment FROM t WHERE body_type = 'TOTAL'
    UNION ALL
    SELECT *, body_type FROM t WHERE body_type IN (
        'RENOVATIONSAGGREGAT', 'KOELEANLAEG', 'LUKKET_KASSE',
        'LAESSEBAGSMAEK', 'TANK', 'LAESSEKRAN')
)"""


def new_truck_mix(sender_expr: str) -> str:
    return f"""
    WITH t AS (FROM {_FUEL_DETAILS} WHERE file_kind = 'registrations'), s AS {_SEGMENTS}, totals AS (
        SELECT {sender_expr} AS sender_id, segment, kind, bucket AS period, fuel,
            sum(vehicles)::bigint AS vehicles
        FROM {with_year_buckets("s", "date_from", latest_of="t")} GROUP BY ALL
    )
    SELECT *, {round_pct("vehicles", "sum(vehicles) OVER w")} AS share
    FROM totals WINDOW w AS (PARTITION BY sender_id, segment, kind, period)
    """


def truck_stock_mix(sender_expr: str) -> str:
    return f"""
    WITH t AS (FROM {_FUEL_DETAILS} WHERE file_kind = 'stock'), totals AS (
        SELECT {sender_expr} AS sender_id, segment, as_of AS period, fuel,
            sum(vehicles)::bigint AS vehicles
        FROM {_SEGMENTS} WHERE month(as_of) = 12 OR as_of = (SELECT max(as_of) FROM t) GROUP BY ALL
    )
    SELECT *, if(segment IN ('all', 'lette', 'tunge'), {pct("vehicles", "sum(vehicles) OVER w")},
        {round_pct("vehicles", "sum(vehicles) OVER w")}) AS share
    FROM totals WINDOW w AS (PARTITION BY sender_id, segment, period)
    """


def continuous_stock(sender_expr: str) -> str:
    return f"""
    SELECT {sender_expr} AS sender_id, as_of, body_type, fuel,
        if(as_of < '2024-10-31', 'old', 'new') AS method, sum(vehicles)::bigint AS vehicles
    FROM ({TRUCK_EXTRACTS})
    WHERE file_kind = 'stock' AND (weight = 'samlet') = (as_of < '2024-10-31') GROUP BY ALL
    """


def truck_change_since_december(sender_expr: str) -> str:
    return f"""
    WITH h AS (
        FROM ({continuous_stock(sender_expr)}) WHERE body_type = 'TOTAL' AND as_of = last_day(as_of)
    )
    SELECT sender_id, h.as_of AS period, fuel, h.vehicles, h.vehicles - d.vehicles AS net_change,
        if(net_change >= 0, 'steget', 'faldet') AS direction
    FROM h JOIN h d USING (sender_id, fuel)
    WHERE d.as_of = make_date(year(h.as_of) - 1, 12, 31) AND year(h.as_of) >= 2020
        AND month(h.as_of) = (SELECT month(max(as_of)) FROM h)
    """


def truck_key_figures(sender_expr: str) -> str:
    return f"""
    WITH t AS (
        SELECT * REPLACE ({sender_expr} AS sender_id) FROM {_FUEL_DETAILS} WHERE body_type = 'TOTAL'
    ), snapshots AS (
        SELECT sender_id, as_of, sum(vehicles)::bigint AS stock,
            sum(if(fuel = 'El', vehicles, 0))::bigint AS electric,
            sum(if(weight = 'lette', vehicles, 0)) AS light
        FROM t WHERE file_kind = 'stock' GROUP BY ALL
    ), newest AS (
        SELECT sender_id, as_of, lag(as_of) OVER w AS previous_as_of, stock, electric,
            {pct("electric", "stock")} AS electric_share, {pct("light", "stock")} AS light_share,
            electric - lag(electric) OVER w AS electric_change
        FROM snapshots WINDOW w AS (PARTITION BY sender_id ORDER BY as_of)
        QUALIFY lead(as_of) OVER w IS NULL
    ), sold AS (
        SELECT sender_id, year(date_from) AS aar, sum(vehicles)::bigint AS total,
            sum(if(fuel = 'El', vehicles, 0))::bigint AS electric
        FROM t WHERE file_kind = 'registrations' GROUP BY ALL
    )
    SELECT n.*, coalesce(a.total, 0) AS new_total, coalesce(a.electric, 0) AS new_electric,
        coalesce(b.electric, 0) AS new_electric_last_year
    FROM newest n
    LEFT JOIN sold a ON a.sender_id = n.sender_id AND a.aar = year(n.as_of)
    LEFT JOIN sold b ON b.sender_id = n.sender_id AND b.aar = year(n.as_of) - 1
    """


_BY_WEIGHT = f"""(
    SELECT *, unnest(['all', weight]) AS segment FROM ({TRUCK_EXTRACTS})
    WHERE body_type = 'TOTAL' AND fuel <> 'Total'
)"""
_REGISTRATIONS_BY_WEIGHT = (
    f"(FROM {_BY_WEIGHT} WHERE file_kind = 'registrations' AND weight <> 'samlet')"
)
_YEAR_END_STOCK_BY_WEIGHT = f"""(
    FROM {_BY_WEIGHT}
    WHERE file_kind = 'stock' AND segment <> 'samlet'
        AND (weight = 'samlet') = (as_of < '2024-10-31')
    QUALIFY as_of = max(as_of) OVER (PARTITION BY year(as_of))
)"""

NEW_TRUCK_HEADLINES = f"""
SELECT sender_id AS segment, *
FROM ({electric_headlines(_REGISTRATIONS_BY_WEIGHT, "date_from", 2020, "segment")})
"""
TRUCK_STOCK_HEADLINES = f"""
WITH h AS ({electric_stock_headlines(_YEAR_END_STOCK_BY_WEIGHT, "segment", 2020)})
SELECT h.*, {round_pct("h.electric", "a.electric")} AS share_of_electric
FROM h LEFT JOIN (FROM h WHERE segment = 'all') a USING (scope, as_of)
"""

TRUCK_HEADLINES = truck_key_figures("sender_id")
TRUCK_REGISTRATION_MIX = new_truck_mix("sender_id")
TRUCK_YEAR_END_STOCK = truck_stock_mix("sender_id")
TRUCK_STOCK_HISTORY = continuous_stock("sender_id")
TRUCK_YTD_CHANGE = truck_change_since_december("sender_id")

TRUCK_VS_FORECAST = f"""
WITH t AS (
    SELECT *, max(as_of) OVER () AS latest FROM ({TRUCK_EXTRACTS})
    WHERE file_kind = 'stock' AND weight IN ('lette', 'tunge') AND body_type = 'TOTAL'
), points AS (
    SELECT 'actual' AS kind, as_of AS period, sum(vehicles)::double AS vehicles, NULL::double AS gap
    FROM t WHERE fuel = 'El' AND as_of IN (latest, make_date(year(latest) - 1, 12, 31))
    GROUP BY as_of
    UNION ALL
    SELECT 'forecast', make_date(aar, 12, 31), sum(vaerdi),
        sum(vaerdi) - (SELECT sum(vehicles) FROM t WHERE fuel = 'El' AND as_of = latest)
    FROM {PROJECTED_ELECTRIC}
    WHERE type_navn = 'Lastbiler' AND aar - (SELECT year(max(as_of)) FROM t) IN (0, 1) GROUP BY aar
)
SELECT *, abs(gap) AS abs_gap FROM points
"""

TRUCK_BODY_TYPE_TABLE = f"""
SELECT aar, body_type, upper(words[1:1]) || lower(words[2:]) AS body_label, vehicles, electric,
    (row_number() OVER (PARTITION BY aar ORDER BY electric DESC, body_type))::int AS place
FROM (
    SELECT year(date_from)::int AS aar, body_type, trim(replace(replace(replace(replace(
        body_type, '_', ' '), 'OE', 'Ø'), 'AA', 'Å'), 'AE', 'Æ'), ' ') AS words,
        sum(vehicles)::bigint AS vehicles, sum(if(fuel = 'El', vehicles, 0))::bigint AS electric
    FROM {_FUEL_DETAILS} WHERE file_kind = 'registrations' AND body_type <> 'TOTAL' GROUP BY ALL
)
"""

TRUCK_TOTAL_CHECK = f"""
SELECT *, stated - summed AS difference
FROM (
    SELECT sender_id, file_kind, weight, date_from, as_of, body_type,
        max(vehicles) FILTER (fuel = 'Total') AS stated,
        sum(if(fuel = 'Total', 0, vehicles))::bigint AS summed
    FROM ({TRUCK_EXTRACTS}) GROUP BY ALL
)
WHERE stated IS DISTINCT FROM summed
"""
