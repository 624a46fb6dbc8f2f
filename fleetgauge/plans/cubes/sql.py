"""DuckDB SQL reference queries for the cube jobs."""

from fleetgauge.plans.sql import (
    MONTH_NAMES,
    REGISTRATIONS,
    STOCK,
    month_code_to_date,
    month_label,
    is_valid_month_code,
)

STOCK_CUBE_LOAD = f"""
SELECT distrikt, biltype, brug, driv, {month_code_to_date("tid")} AS period,
    a.label AS area_label, u.label[1:5] AS usage_label, f.label AS fuel_label,
    CASE WHEN f.label IN ('Benzin', 'Diesel', 'El', 'Drivmidler i alt') THEN f.label
        WHEN contains(f.label, 'hybrid') THEN 'Plug-in-hybrid'
        ELSE 'Øvrige drivmidler' END AS fuel,
    indhold AS vehicles
FROM (SELECT DISTINCT * FROM stock_cube WHERE {is_valid_month_code("tid")})
LEFT JOIN codebook a ON a.dimension = 'omraade' AND a.code = omraade
LEFT JOIN codebook u ON u.dimension = 'brug' AND u.code = brug
LEFT JOIN codebook f ON f.dimension = 'driv' AND f.code = driv
WHERE biltype IN ('4000101002', '4000102000') AND brug IN ('1000', '1100', '1200')
"""

_BEST_VERSIONS = f"""(
    SELECT w.*, s.hentet AS stored_hentet, s.indhold AS stored_indhold
    FROM (
        SELECT * FROM (FROM stock_cube UNION ALL FROM cube_revisions) WHERE {is_valid_month_code("tid")}
        QUALIFY row_number() OVER (
            PARTITION BY distrikt, biltype, brug, driv, tid
            ORDER BY hentet DESC, indhold DESC NULLS LAST) = 1
    ) w
    LEFT JOIN (SELECT DISTINCT * FROM stock_cube) s USING (distrikt, biltype, brug, driv, tid)
)"""

CUBE_REVISION_MERGE = f"""
SELECT distrikt, biltype, brug, driv, tid, indhold, hentet,
    CASE WHEN stored_hentet IS NULL THEN 'inserted'
        WHEN stored_hentet <> hentet OR stored_indhold IS DISTINCT FROM indhold THEN 'updated'
        ELSE 'kept' END AS action
FROM {_BEST_VERSIONS}
"""

REVISION_IMPACT = f"""
SELECT biltype, driv, tid, count_if(was <> becomes)::bigint AS cells_changed,
    sum(was)::bigint AS old_vehicles, sum(becomes)::bigint AS new_vehicles,
    sum(becomes - was)::bigint AS difference
FROM (
    SELECT *, coalesce(stored_indhold, 0) AS was, coalesce(indhold, 0) AS becomes
    FROM {_BEST_VERSIONS} WHERE brug = '1000'
)
GROUP BY ALL HAVING cells_changed > 0
"""

CUBE_TOTAL_CHECK = f"""
WITH s AS {STOCK}, checks AS (
    SELECT distrikt, biltype, tid, 'fuel' AS check_name, brug AS code, t.indhold AS stated,
        sum(d.indhold)::bigint AS summed, count(*)::int AS details
    FROM s t JOIN s d USING (distrikt, biltype, tid, brug)
    WHERE t.driv = '20200' AND d.driv <> '20200' GROUP BY ALL
    UNION ALL
    SELECT distrikt, biltype, tid, 'usage', driv, t.indhold, sum(d.indhold)::bigint, count(*)::int
    FROM s t JOIN s d USING (distrikt, biltype, tid, driv)
    WHERE t.brug = '1000' AND d.brug IN ('1100', '1200') GROUP BY ALL
)
SELECT *, stated - summed AS difference FROM checks WHERE stated <> summed
"""

SERIES_COVERAGE = f"""
WITH s AS {STOCK}
SELECT distrikt, biltype, brug, driv, min(period) AS first_period, max(period) AS latest_period,
    list(period ORDER BY period DESC)[2] AS previous_period,
    arg_max(indhold, period) AS latest_value, count(*)::int AS months,
    (date_diff('month', min(period), max(period)) + 1 - count(*))::int AS missing_months,
    coalesce(max(date_diff('month', period, following) - 1), 0)::int AS longest_gap,
    date_diff('month', max(period), (SELECT max(period) FROM s))::int AS months_behind
FROM (
    SELECT *, lead(period) OVER (
        PARTITION BY distrikt, biltype, brug, driv ORDER BY period) AS following
    FROM s
)
GROUP BY distrikt, biltype, brug, driv
"""

PERIOD_CALENDAR = f"""
SELECT tid, row_count, period, last_day(period) AS month_end,
    date_trunc('quarter', period)::date AS quarter_start,
    strftime(period + INTERVAL 1 MONTH, '%YM%m') AS next_tid,
    round(year(period) + (month(period) - 1) / 12, 3) AS decimal_year,
    {month_label("period")} AS month_label,
    quarter(period) || '. kvt ' || year(period) AS quarter_label,
    year(period) || if(month(period) = 12, '', ' (' || {MONTH_NAMES}[month(period)] || ')')
        AS stock_label
FROM (
    SELECT tid, count(*) AS row_count,
        CASE WHEN {is_valid_month_code("tid")} THEN {month_code_to_date("tid")} END AS period
    FROM (FROM stock_cube UNION ALL FROM registration_cube) GROUP BY tid
)
"""

STOCK_FLOW_BALANCE = f"""
WITH s AS (FROM {STOCK} WHERE brug = '1000'), r AS (FROM {REGISTRATIONS} WHERE brug = '1000')
SELECT s.distrikt, s.biltype, s.driv, s.period, s.indhold - p.indhold AS net_change,
    coalesce(r.indhold, 0) AS registered, registered - net_change AS net_outflow
FROM s
LEFT JOIN r USING (distrikt, biltype, driv, period)
JOIN s p ON (p.distrikt, p.biltype, p.driv) = (s.distrikt, s.biltype, s.driv)
    AND p.period = s.period - INTERVAL 1 MONTH
WHERE EXISTS (FROM r o WHERE o.distrikt = s.distrikt AND o.period = s.period)
"""
