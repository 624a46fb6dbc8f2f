"""DuckDB SQL equivalents of the refresh jobs."""

from fleetgauge.plans.deliveries.sql import FILE_CATALOG
from fleetgauge.plans.sql import month_code_to_date, month_label, is_valid_month_code

_SOURCE_MONTHS = f"""(
    SELECT DISTINCT * FROM (
        SELECT distrikt, 'Personbil' AS rapport, tid FROM stock_cube WHERE {is_valid_month_code("tid")}
        UNION ALL
        SELECT distrikt, 'Ladestander', strftime(yearmonthshort, '%YM%m') FROM charger_outlets
        UNION ALL
        SELECT sender_id, folder, strftime(as_of, '%YM%m') FROM ({FILE_CATALOG})
        WHERE file_kind = 'stock' AND folder IN ('Lastbil', 'Bus')
    ) WHERE tid IS NOT NULL
)"""

REPORT_PERIOD_CONTEXT = f"""
SELECT rapport, periods[-1] AS first_period, periods[2] AS previous_period,
    periods[1] AS latest_period, {month_label("periods[1]")} AS latest_label,
    districts[2] AS previous_districts, districts[1] AS latest_districts
FROM (
    SELECT rapport, list({month_code_to_date("tid")} ORDER BY tid DESC) AS periods,
        list(n ORDER BY tid DESC) AS districts
    FROM (SELECT rapport, tid, count(*) AS n FROM {_SOURCE_MONTHS} GROUP BY ALL) GROUP BY rapport
)
"""

STALE_REPORTS = f"""
WITH sources AS (
    SELECT distrikt, rapport, max(tid) AS source_period FROM {_SOURCE_MONTHS} GROUP BY ALL
), logged AS (
    SELECT distrikt, rapport, max(aarmd) AS logged_period
    FROM run_log WHERE {is_valid_month_code("aarmd")} GROUP BY ALL
)
SELECT *, source_period IS DISTINCT FROM logged_period AS stale
FROM sources LEFT JOIN logged USING (distrikt, rapport) WHERE source_period IS NOT NULL
"""

RUN_LOG_COMPACT = f"""
SELECT distrikt, rapport, aarmd, min(koersels_dato) AS koersels_dato, count(*) AS entries,
    aarmd IS NOT DISTINCT FROM
        max(aarmd) FILTER ({is_valid_month_code("aarmd")}) OVER (PARTITION BY distrikt, rapport) AS is_latest
FROM run_log GROUP BY distrikt, rapport, aarmd
"""

REPORT_REFRESH = f"""
SELECT distrikt, rapport, aarmd, min(koersels_dato) AS koersels_dato, false AS added
FROM run_log GROUP BY distrikt, rapport, aarmd
UNION ALL
SELECT *, TIMESTAMP '2025-10-15 06:00:00', true
FROM (
    SELECT distrikt, rapport, source_period FROM ({STALE_REPORTS}) WHERE stale
    EXCEPT SELECT distrikt, rapport, aarmd FROM run_log
)
"""
