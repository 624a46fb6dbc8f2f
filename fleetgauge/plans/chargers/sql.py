"""DuckDB SQL reference queries for the charger jobs."""

from fleetgauge.plans.sql import (
    IS_ELECTRIC_CAR,
    STOCK,
    parse_count,
    month_label,
    pct,
    round_ratio,
)

OUTLETS = f"""(
    SELECT *, date_trunc('month', yearmonthshort)::date AS period,
        {parse_count("trim(sum_af_outlets, ' ')")} AS n,
        CASE WHEN pwr_range = 'A 0-22kW' THEN 'Normallader'
            WHEN pwr_range IN ('B 23-49kW', 'C 50-99kW') THEN 'Hurtiglader'
            WHEN pwr_range IN ('D 100-149kW', 'E 150- kW') THEN 'Lynlader'
            ELSE 'Uoplyst' END AS power_class
    FROM charger_outlets
    WHERE yearmonthshort IS NOT NULL AND (export_name = 'main' OR export_name = 'supplement'
        AND date_trunc('month', yearmonthshort) > (
            SELECT coalesce(max(yearmonthshort), '-infinity') FROM charger_outlets
            WHERE export_name = 'main'))
)"""

CHARGER_SPLICE = f"""
SELECT site_id, period, power_class, export_name, sum(n)::bigint AS outlets,
    count(*) - count(*) FILTER (regexp_full_match(sum_af_outlets, ' *[0-9]{{1,9}} *')) AS bad_counts
FROM {OUTLETS} GROUP BY ALL
"""


def capacity_mix_sql(area_expr: str, power_class_expr: str = "power_class") -> str:
    return f"""
    WITH totals AS (
        SELECT {area_expr} AS omraade, period, {power_class_expr} AS power_class, sum(n)::bigint AS outlets
        FROM {OUTLETS} WHERE year(period) >= 2020 GROUP BY ALL
    ), m AS (
        SELECT *, {pct("outlets", "sum(outlets) OVER (PARTITION BY omraade, period)")} AS share
        FROM totals
    )
    SELECT m.*, m.outlets - a.outlets AS change_1, m.outlets - b.outlets AS change_12,
        {pct("change_1", "a.outlets")} AS pct_1, {pct("change_12", "b.outlets")} AS pct_12,
        b.share AS share_12
    FROM m
    LEFT JOIN m a ON a.omraade = m.omraade AND a.power_class = m.power_class
        AND a.period = m.period - INTERVAL 1 MONTH
    LEFT JOIN m b ON b.omraade = m.omraade AND b.power_class = m.power_class
        AND b.period = m.period - INTERVAL 12 MONTH
    """


CHARGER_CAPACITY_MIX = capacity_mix_sql("omraade")

CHARGER_HEADLINES = f"""
WITH h AS (({capacity_mix_sql("'all'")}) UNION ALL ({capacity_mix_sql("'all'", "'I alt'")}))
SELECT * EXCLUDE (omraade),
    (SELECT (max(y.outlets) - min(y.outlets)) / count(*) FROM h y
        WHERE y.power_class = h.power_class AND year(y.period) = year(h.period)) AS range_growth,
    (SELECT (h.outlets - d.outlets) / month(h.period) FROM h d
        WHERE d.power_class = h.power_class AND d.period = make_date(year(h.period) - 1, 12, 1)
    ) AS growth_since_december,
    {month_label("period")} AS label
FROM h WHERE period = (SELECT max(period) FROM h)
"""

CARS_PER_OUTLET = f"""
SELECT distrikt, period, indhold AS electric_cars, outlets,
    {round_ratio("indhold", "outlets", 2)} AS cars_per_outlet
FROM (SELECT distrikt, period, sum(n)::bigint AS outlets FROM {OUTLETS} GROUP BY ALL)
JOIN {STOCK} USING (distrikt, period)
WHERE {IS_ELECTRIC_CAR} AND year(period) >= 2020
"""

CARS_PER_OUTLET_TREND = f"""
SELECT distrikt, count(*)::int AS months,
    min(period) AS first_period, arg_min(cars_per_outlet, period) AS first_ratio,
    first(period ORDER BY cars_per_outlet DESC, period) AS peak_period,
    max(cars_per_outlet) AS peak_ratio,
    max(period) AS last_period, arg_max(cars_per_outlet, period) AS last_ratio
FROM ({CARS_PER_OUTLET}) WHERE cars_per_outlet IS NOT NULL GROUP BY distrikt
"""

CHARGER_AVERAGE_GROWTH = f"""
WITH totals AS (
    SELECT distrikt, period, sum(n)::bigint AS outlets, max(period) OVER () AS latest
    FROM {OUTLETS} GROUP BY distrikt, period
), this_year AS (
    SELECT distrikt, latest, count(*)::int AS months,
        (max(outlets) - min(outlets)) / count(*) AS range_growth,
        max(outlets) FILTER (period = latest) AS latest_outlets
    FROM totals WHERE year(period) = year(latest) GROUP BY ALL
)
SELECT y.distrikt, y.months, range_growth, latest_outlets,
    (latest_outlets - d.outlets) / month(y.latest) AS growth_since_december
FROM this_year y
LEFT JOIN totals d ON d.distrikt = y.distrikt AND d.period = make_date(year(y.latest) - 1, 12, 1)
"""

EXACT_SITE_COUNTS = f"""
SELECT area, aar, count(*) AS row_count, count(DISTINCT site_id) AS sites
FROM (
    SELECT site_id, year(yearmonthshort)::int AS aar,
        unnest(['all', 'region:' || coalesce(region_navn, 'Uoplyst')]) AS area
    FROM charger_outlets
    WHERE yearmonthshort IS NOT NULL AND {parse_count("trim(sum_af_outlets, ' ')")} > 0
)
GROUP BY ALL
"""
