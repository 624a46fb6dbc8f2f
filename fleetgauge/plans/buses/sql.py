"""DuckDB SQL reference queries for the bus jobs."""

from fleetgauge.plans.deliveries.sql import FILE_CATALOG
from fleetgauge.plans.sql import (
    FILE_KEY,
    NON_EMPTY_CELLS,
    SHEET_KEY,
    parse_count,
    electric_headlines,
    electric_stock_headlines,
    with_year_buckets,
    year_start,
    pct,
    round_pct,
    snapshot_label,
)

_FUEL_CASE_SQL = """CASE WHEN regexp_extract(f.cell, 'PHEV|El') = 'El' THEN 'El'
    WHEN f.cell = 'Diesel' THEN 'Diesel' ELSE 'Øvrige drivmidler' END"""


def _header_column_sql(header: str, header_row: int) -> str:
    return f"""(
        SELECT {SHEET_KEY}, min(col_no) AS col_no FROM c
        WHERE row_no = {header_row} AND upper(cell) = '{header}' GROUP BY ALL
    )"""


def _column_cells_sql(header: str, header_row: int) -> str:
    return f"""(
        FROM c SEMI JOIN {_header_column_sql(header, header_row)} USING ({SHEET_KEY}, col_no)
        WHERE row_no > {header_row}
    )"""


BUS_STOCK_EXTRACTS = f"""
WITH c AS (
    SELECT *, max(row_no) OVER (PARTITION BY {SHEET_KEY}) AS last_row
    FROM {NON_EMPTY_CELLS} JOIN ({FILE_CATALOG}) USING ({FILE_KEY})
    WHERE folder = 'Bus' AND file_kind = 'stock' AND last_of_year
)
SELECT sender_id, f.as_of, u.cell AS anvendelse, {_FUEL_CASE_SQL} AS fuel,
    sum({parse_count("n.cell")})::bigint AS vehicles
FROM {_column_cells_sql("DRIVKRAFT", 10)} f
JOIN {_column_cells_sql("ANVENDELSE", 10)} u USING ({SHEET_KEY}, row_no)
JOIN {_header_column_sql("BESTAND", 10)} USING ({SHEET_KEY})
LEFT JOIN {_column_cells_sql("BESTAND", 10)} n USING ({SHEET_KEY}, row_no)
WHERE row_no < f.last_row GROUP BY ALL
"""

BUS_REGISTRATION_EXTRACTS = f"""
WITH newest AS (
    FROM ({FILE_CATALOG}) WHERE folder = 'Bus' AND file_kind = 'registrations'
    QUALIFY 1 = row_number() OVER (PARTITION BY sender_id ORDER BY as_of DESC NULLS LAST, file_name)
), c AS (FROM {NON_EMPTY_CELLS} JOIN newest USING ({FILE_KEY})), quarters AS (
    SELECT {SHEET_KEY}, col_no,
        try_strptime(cell[-4:] || '-' || try_cast(cell[1] AS int) * 3 - 2, '%Y-%m')::date AS period
    FROM c WHERE row_no = 11 AND regexp_full_match(cell, '[1-4][.] kvartal [0-9]{{4}}')
)
SELECT sender_id, period, u.cell AS anvendelse, {_FUEL_CASE_SQL} AS fuel,
    sum({parse_count("n.cell")})::bigint AS vehicles
FROM (SELECT * EXCLUDE (col_no) FROM {_column_cells_sql("DRIVKRAFT", 11)}) f
JOIN (SELECT * EXCLUDE (col_no) FROM {_column_cells_sql("ANVENDELSE", 11)}) u USING ({SHEET_KEY}, row_no)
JOIN quarters USING ({SHEET_KEY})
LEFT JOIN c n USING ({SHEET_KEY}, row_no, col_no)
WHERE f.cell <> 'Total' AND period + INTERVAL 3 MONTH <= f.as_of + 1 GROUP BY ALL
"""

ORDINARY_REGISTRATIONS = f"""(
    FROM ({BUS_REGISTRATION_EXTRACTS}) WHERE vehicles > 0 AND anvendelse <> 'Særlig anvendelse'
)"""
REGULAR_BUS_STOCK = (
    f"(FROM ({BUS_STOCK_EXTRACTS}) WHERE anvendelse <> 'Særlig anvendelse')"
)


def bus_registration_mix_sql(sender_expr: str) -> str:
    return f"""
    WITH b AS {ORDINARY_REGISTRATIONS}, s AS (
        SELECT *, 'all' AS segment FROM b
        UNION ALL
        SELECT *, 'use:' || anvendelse FROM b WHERE anvendelse NOT IN (
            'Brandsluknings-/redningskørsel', 'Privat buskørsel', 'Privat personkørsel')
    ), totals AS (
        SELECT {sender_expr} AS sender_id, segment, kind, bucket AS period, fuel,
            if(kind = 'latest', quarter(bucket) || '. kvt ', '') || year(bucket) AS label,
            sum(vehicles)::bigint AS vehicles
        FROM {with_year_buckets("s", "period")} GROUP BY ALL
    )
    SELECT *, if(segment = 'all', {round_pct("vehicles", "sum(vehicles) OVER w")},
        {pct("vehicles", "sum(vehicles) OVER w")}) AS share
    FROM totals WINDOW w AS (PARTITION BY sender_id, segment, kind, period)
    """


def bus_stock_mix_sql(sender_expr: str) -> str:
    return f"""
    WITH b AS {REGULAR_BUS_STOCK}, s AS (
        SELECT *, 'all' AS segment FROM b
        UNION ALL
        SELECT *, 'use:' || anvendelse FROM b
        WHERE anvendelse IN ('Buskørsel', 'Rutekørsel', 'Kun godkendt til rutekørsel')
    ), totals AS (
        SELECT {sender_expr} AS sender_id, segment, {year_start("as_of")} AS period, fuel,
            {snapshot_label("max(as_of)")} AS label, sum(vehicles)::bigint AS vehicles
        FROM s GROUP BY ALL
    )
    SELECT *, {pct("vehicles", "sum(vehicles) OVER w")} AS share
    FROM totals WINDOW w AS (PARTITION BY sender_id, segment, period)
    """


BUS_REGISTRATION_MIX = bus_registration_mix_sql("sender_id")
BUS_YEAR_END_STOCK = bus_stock_mix_sql("sender_id")

BUS_HEADLINES = f"""
SELECT 'stock' AS measure, * FROM ({electric_stock_headlines(REGULAR_BUS_STOCK, "sender_id", 2020)})
UNION ALL BY NAME
SELECT 'registrations' AS measure, *
FROM ({electric_headlines(ORDINARY_REGISTRATIONS, "period", 2021)})
"""
