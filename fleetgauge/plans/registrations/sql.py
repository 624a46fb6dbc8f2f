"""DuckDB SQL equivalents of the registration jobs."""

from fleetgauge.plans.imports.sql import USED_CARS
from fleetgauge.plans.sql import (
    IS_CAR,
    REGISTRATIONS,
    month_code_to_date,
    with_year_buckets,
    year_start,
    month_label,
    round_pct,
    is_valid_month_code,
)


def fuel_mix_sql(area_expr: str) -> str:
    return f"""
    WITH r AS {REGISTRATIONS}, totals AS (
        SELECT {area_expr} AS omraade, biltype, brug, kind, bucket AS period, fuel,
            sum(indhold)::bigint AS vehicles
        FROM {with_year_buckets("r", "period")} WHERE driv <> '20200' GROUP BY ALL
    )
    SELECT omraade, biltype, brug, kind, period, fuel,
        CASE WHEN kind = 'latest' THEN {month_label("period")}
            WHEN period + INTERVAL 11 MONTH > (SELECT max(period) FROM r) THEN year(period) || '*'
            ELSE year(period)::varchar END AS label,
        vehicles, {round_pct("vehicles", "sum(vehicles) OVER w")} AS share
    FROM totals WINDOW w AS (PARTITION BY omraade, biltype, brug, kind, period)
    """


REGISTRATION_MIX = fuel_mix_sql("omraade")

REGISTRATION_DOWNLOAD_TABLE = f"""
SELECT omraade, biltype, brug,
    (row_number() OVER (PARTITION BY omraade, biltype, brug ORDER BY kind DESC, period,
        list_position(['Øvrige drivmidler', 'Benzin', 'Diesel', 'Plug-in-hybrid', 'El'], fuel)))
        ::int AS nr,
    b.label AS kommune, m.label AS periode, fuel AS drivmiddel,
    translate(format('{{:,}}', vehicles), ',', '.') AS antal,
    translate(format('{{:,.1f}}', share), ',.', '.,') AS andel
FROM ({REGISTRATION_MIX}) m LEFT JOIN codebook b ON dimension = 'omraade' AND code = omraade
WHERE year(period) > (SELECT year(max(period)) - 6 FROM {REGISTRATIONS})
"""

REGISTRATION_HEADLINES = f"""
WITH r AS (SELECT *, max(period) OVER () AS latest FROM {REGISTRATIONS}), scoped AS (
    SELECT *, unnest(['this_year', 'last_year', 'base_year', 'latest_month']) AS scope,
        indhold * unnest([year(period) = year(latest), year(period) = year(latest) - 1,
            year(period) = 2019, period = latest])::int AS n
    FROM r WHERE driv <> '20200'
), totals AS (
    SELECT omraade, biltype, brug, scope, sum(n)::bigint AS total,
        sum(if(fuel_label = 'El', n, 0))::bigint AS electric,
        sum(if(fuel_label IN ('Benzin', 'Diesel'), n, 0))::bigint AS fossil
    FROM scoped GROUP BY ALL
)
SELECT *, {round_pct("electric", "total")} AS electric_share,
    {round_pct("fossil", "total")} AS fossil_share
FROM totals
"""

REGISTRATION_QUARTER_TOTALS = f"""
WITH r AS (
    SELECT DISTINCT *, {month_code_to_date("tid")} AS start FROM registration_cube WHERE {is_valid_month_code("tid")}
), quarters AS (
    SELECT omraade, biltype, brug, driv, date_trunc('quarter', start)::date AS period,
        min(start) AS first_month, coalesce(sum(indhold), 0)::bigint AS known_sum,
        if(count(*) = count(indhold), sum(indhold), NULL)::bigint AS strict_sum,
        count(*) - count(indhold) AS suppressed
    FROM r GROUP BY ALL
)
SELECT *, period + INTERVAL 2 MONTH <= (SELECT max(start) FROM r) AS finished FROM quarters
"""

VAN_USAGE_SHARES = f"""
SELECT distrikt, aar, all_vans, household, business,
    {round_pct("business", "all_vans")} AS business_share,
    {round_pct("household_electric", "household")} AS household_electric_share,
    {round_pct("business_electric", "business")} AS business_electric_share
FROM (
    SELECT distrikt, year(period)::int AS aar,
        sum(if(brug = '1000', indhold, 0))::bigint AS all_vans,
        sum(if(brug = '1100', indhold, 0))::bigint AS household,
        sum(if(brug = '1200', indhold, 0))::bigint AS business,
        sum(if(brug = '1100' AND driv = '20225', indhold, 0)) AS household_electric,
        sum(if(brug = '1200' AND driv = '20225', indhold, 0)) AS business_electric
    FROM {REGISTRATIONS}
    WHERE biltype = '4000102000' AND brug IN ('1000', '1100', '1200') AND driv <> '20200'
        AND year(period) >= 2020
    GROUP BY ALL
)
"""

RECORD_ELECTRIC_MONTH = f"""
WITH monthly AS (
    SELECT omraade, biltype, brug, period,
        (sum(indhold) FILTER (driv = '20225'))::bigint AS electric, sum(indhold)::bigint AS total
    FROM {REGISTRATIONS} WHERE driv <> '20200' GROUP BY ALL
), records AS (
    SELECT *, {round_pct("electric", "total")} AS share FROM monthly
    WHERE electric IS NOT NULL AND total > 0
    QUALIFY share = max(share) OVER (PARTITION BY omraade, biltype, brug)
)
SELECT *, 1 = row_number() OVER (PARTITION BY omraade, biltype, brug ORDER BY period) AS is_first
FROM records
"""

ELECTRIC_SHARE_BY_YEAR = f"""
WITH r AS (SELECT *, year(max(period) OVER ())::int AS latest_year FROM {REGISTRATIONS}),
yearly AS (
    SELECT distrikt, biltype, latest_year, latest_year - year(period) AS age,
        {round_pct("sum(if(driv = '20225', indhold, 0))", "sum(indhold)")} AS share
    FROM r WHERE brug = '1000' AND driv <> '20200' GROUP BY ALL
)
SELECT distrikt, biltype, latest_year,
    {", ".join(f"max(share) FILTER (age = {age}) AS share_y{age}" for age in range(6))}
FROM yearly WHERE age <= 5 GROUP BY ALL
"""

_SALES = f"""(
    SELECT distrikt, period, fuel, indhold AS n, true AS is_new
    FROM {REGISTRATIONS} WHERE {IS_CAR} AND driv <> '20200'
    UNION ALL
    SELECT sender_id, date_trunc('month', date_from)::date, fuel, vehicles, false FROM {USED_CARS}
)"""

CAR_TOTAL_SALES_MIX = f"""
WITH sales AS {_SALES}, bucketed AS (
    SELECT *, 'year' AS kind, {year_start("period")} AS bucket FROM sales
    WHERE year(period) >= (SELECT year(max(period)) - 5 FROM sales)
    UNION ALL
    SELECT *, 'latest', period FROM sales
    WHERE period = (SELECT min(reach) FROM (SELECT max(period) AS reach FROM sales GROUP BY is_new))
), totals AS (
    SELECT kind, bucket AS period, fuel, sum(if(is_new, n, 0))::bigint AS new_vehicles,
        sum(if(is_new, 0, n))::bigint AS used_vehicles, sum(n)::bigint AS vehicles
    FROM bucketed GROUP BY ALL
)
SELECT *, {round_pct("vehicles", "sum(vehicles) OVER w")} AS share
FROM totals WINDOW w AS (PARTITION BY kind, period)
"""


def peak_sales_year_sql(district_expr: str) -> str:
    return f"""
    WITH yearly AS (
        SELECT {district_expr} AS distrikt, year(period)::int AS aar, sum(n)::bigint AS total
        FROM {_SALES} GROUP BY ALL
    )
    SELECT distrikt, first(aar ORDER BY total DESC, aar) AS peak_year, max(total) AS peak_total,
        max(total) FILTER (age = 1) AS last_year_total
    FROM (SELECT *, max(aar) OVER () - aar AS age FROM yearly) WHERE age <= 5 GROUP BY distrikt
    """


PEAK_SALES_YEAR = peak_sales_year_sql("distrikt")
