"""DuckDB SQL for the closed-form growth curve fit and for the inputs to the other models."""

from fleetgauge.plans.sql import IS_CAR, IS_ELECTRIC_CAR, REGISTRATIONS, STOCK, pct

GROWTH_CURVE_FIT = f"""
WITH s AS (FROM {STOCK} WHERE {IS_ELECTRIC_CAR}), points AS (
    SELECT distrikt, year(s.period) - 2022 + (month(s.period) - 1) / 12 AS x,
        s.indhold - p.indhold AS added
    FROM s JOIN s p USING (distrikt)
    WHERE p.period = s.period - INTERVAL 1 MONTH AND year(s.period) >= 2022 AND added > 0
)
SELECT distrikt, count(*)::int AS months, exp(regr_intercept(ln(added), x)) AS base,
    exp(regr_slope(ln(added), x)) AS yearly_factor
FROM points GROUP BY distrikt HAVING count(*) >= 3
"""

ADOPTION_POINTS = f"""
WITH r AS (
    SELECT *, year(period) - 2022 + (month(period) - 1) / 12 AS x, max(x) OVER () AS latest_x
    FROM {REGISTRATIONS}
)
SELECT distrikt, x, latest_x, sum(if(driv = '20225', indhold, 0))::bigint AS electric,
    sum(if(driv = '20225', 0, indhold))::bigint AS other
FROM r WHERE {IS_CAR} AND driv <> '20200' AND indhold > 0 GROUP BY ALL
"""

SEASONAL_POINTS = f"""
WITH r AS (FROM {REGISTRATIONS} WHERE {IS_CAR} AND driv = '20200' AND indhold > 0)
SELECT distrikt, period, indhold AS vehicles FROM r
WHERE distrikt IN (SELECT distrikt FROM r GROUP BY distrikt, year(period) HAVING count(*) = 12)
"""

DISTRICT_FUEL_MIXES = f"""
SELECT distrikt, {pct("sum(if(fuel_label = 'El', indhold, 0))", "sum(indhold)")} AS electric,
    {pct("sum(if(fuel_label = 'Benzin', indhold, 0))", "sum(indhold)")} AS petrol,
    {pct("sum(if(fuel_label = 'Diesel', indhold, 0))", "sum(indhold)")} AS diesel
FROM (FROM {STOCK} QUALIFY period = max(period) OVER ())
WHERE {IS_CAR} AND driv <> '20200' GROUP BY distrikt HAVING sum(indhold) > 0
"""

HELD_OUT_REGISTRATIONS = f"""
WITH r AS (
    FROM (SELECT *, max(period) OVER () AS latest FROM {REGISTRATIONS}) WHERE {IS_ELECTRIC_CAR}
), held_out AS (
    SELECT distrikt, (latest - to_months(unnest(range(6))::int))::date AS period
    FROM (SELECT DISTINCT distrikt, latest FROM r WHERE period <= latest - INTERVAL 6 MONTH)
)
SELECT h.*, coalesce(a.indhold, 0) AS actual, coalesce(b.indhold, 0) AS baseline
FROM held_out h LEFT JOIN r a USING (distrikt, period)
LEFT JOIN r b ON b.distrikt = h.distrikt AND b.period = h.period - INTERVAL 12 MONTH
"""
