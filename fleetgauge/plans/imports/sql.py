"""DuckDB SQL equivalents of the used-car import jobs."""

from fleetgauge.plans.deliveries.sql import FILE_CATALOG
from fleetgauge.plans.sql import (
    FILE_KEY,
    NON_EMPTY_CELLS,
    SHEET_KEY,
    parse_count,
    electric_headlines,
    with_year_buckets,
    round_pct,
)

USED_IMPORT_EXTRACTS = f"""
WITH c AS (FROM {NON_EMPTY_CELLS} WHERE folder = 'Personbil'), labels AS (
    FROM c WHERE col_no = 2 QUALIFY row_no > min(row_no) OVER (PARTITION BY {SHEET_KEY})
), firsts AS (
    SELECT sender_id, date_from, as_of, {parse_count("n.cell")} AS amount,
        coalesce(nullif(regexp_extract(labels.cell, 'PHEV|El'), ''), labels.cell) AS short
    FROM labels JOIN ({FILE_CATALOG}) USING ({FILE_KEY})
    LEFT JOIN (FROM c WHERE col_no = 3) n USING ({SHEET_KEY}, row_no)
    WHERE date_from IS NOT NULL AND as_of IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sender_id, date_from, as_of, labels.cell ORDER BY file_name, sheet, row_no)
)
SELECT sender_id, date_from, as_of,
    CASE WHEN short = 'PHEV' THEN 'Plug-in-hybrid' WHEN short = 'El' THEN 'El'
        WHEN short IN ('Benzin', 'Benzin (MHEV)') THEN 'Benzin'
        WHEN short IN ('Diesel', 'Diesel (MHEV)') THEN 'Diesel'
        WHEN short = 'Total for rapport' THEN 'Total' ELSE 'Øvrige drivmidler' END AS fuel,
    sum(amount)::bigint AS vehicles
FROM firsts GROUP BY ALL
"""

USED_CARS = f"(FROM ({USED_IMPORT_EXTRACTS}) WHERE fuel <> 'Total')"


def import_mix_sql(sender_expr: str) -> str:
    return f"""
    WITH used AS {USED_CARS}, totals AS (
        SELECT {sender_expr} AS sender_id, kind, bucket AS period, fuel,
            sum(vehicles)::bigint AS vehicles
        FROM {with_year_buckets("used", "date_from")} GROUP BY ALL
    )
    SELECT *, {round_pct("vehicles", "sum(vehicles) OVER w")} AS share
    FROM totals WINDOW w AS (PARTITION BY sender_id, kind, period)
    """


USED_IMPORT_MIX = import_mix_sql("sender_id")
USED_IMPORT_HEADLINES = electric_headlines(USED_CARS, "date_from", 2019)
