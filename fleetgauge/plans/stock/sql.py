"""DuckDB SQL equivalents of the stock jobs."""

from fleetgauge.plans.chargers.sql import OUTLETS
from fleetgauge.plans.projections.sql import PROJECTED_ELECTRIC
from fleetgauge.plans.sql import (
    IS_CAR,
    IS_ELECTRIC_CAR,
    REGISTRATIONS,
    STOCK,
    month_label,
    pct,
    round_ratio,
    round_pct,
    snapshot_label,
)

_STOCK_WITH_REFERENCE_DATES = f"""(
    SELECT *, max(period) OVER () AS latest, make_date(year(latest) - 1, 12, 1) AS december
    FROM {STOCK}
)"""


def _monthly_stock(unit_expr: str, fuel_expr: str = "fuel") -> str:
    """Build a subquery for monthly stock and month-over-month change by unit, type and fuel."""
    return f"""(
        WITH m AS (
            SELECT {unit_expr} AS unit, biltype, {fuel_expr} AS fuel, period, latest,
                sum(indhold)::bigint AS vehicles
            FROM {_STOCK_WITH_REFERENCE_DATES} WHERE brug = '1000' GROUP BY ALL
        )
        SELECT m.*, year(m.latest) - year(m.period) AS age, m.vehicles - p.vehicles AS net_change
        FROM m LEFT JOIN m p ON p.unit = m.unit AND p.biltype = m.biltype AND p.fuel = m.fuel
            AND p.period = m.period - INTERVAL 1 MONTH
    )"""


def year_end_mix(area_expr: str) -> str:
    return f"""
    WITH s AS {STOCK}, totals AS (
        SELECT {area_expr} AS omraade, biltype, brug, period, fuel, {snapshot_label("period")} AS label,
            sum(indhold)::bigint AS vehicles
        FROM s WHERE driv <> '20200' AND year(period) >= 2019
            AND period IN (SELECT max(period) FROM s GROUP BY year(period))
        GROUP BY ALL
    )
    SELECT *, {pct("vehicles", "sum(vehicles) OVER w")} AS share
    FROM totals WINDOW w AS (PARTITION BY omraade, biltype, brug, period)
    """


def change_since_december(area_expr: str) -> str:
    return f"""
    WITH m AS {_monthly_stock(area_expr, "if(fuel IN ('Benzin', 'Diesel'), 'Fossil', fuel)")}
    SELECT unit AS omraade, biltype, m.period, fuel, m.vehicles,
        m.vehicles - d.vehicles AS net_change
    FROM m JOIN m d USING (unit, biltype, fuel)
    WHERE d.period = make_date(year(m.period) - 1, 12, 1) AND month(m.period) = month(m.latest)
        AND year(m.period) >= 2020 AND fuel <> 'Øvrige drivmidler'
    """


def seasonal_additions(area_expr: str) -> str:
    return f"""
    WITH c AS (FROM {_monthly_stock(area_expr)} WHERE net_change IS NOT NULL AND fuel <> 'Øvrige drivmidler')
    SELECT unit AS omraade, biltype, if(age = 0, 'current', 'previous') AS kind, period, fuel,
        net_change
    FROM c WHERE age <= 1
    UNION ALL
    SELECT unit, biltype, 'mean', make_date(year(latest) - 1, month(period), 1), fuel,
        ({round_ratio("sum(net_change)", "count(*)", 0)})::bigint
    FROM c WHERE age BETWEEN 1 AND 5 GROUP BY ALL
    """


def electric_vs_forecast(district_expr: str) -> str:
    return f"""
    WITH s AS {_STOCK_WITH_REFERENCE_DATES}, actual AS (
        SELECT {district_expr} AS distrikt,
            if(biltype = '4000101002', 'Personbiler', 'Varebiler') AS type_navn, period, latest,
            sum(indhold)::double AS vehicles
        FROM s WHERE biltype IN ('4000101002', '4000102000') AND brug = '1000' AND driv = '20225'
            AND period IN (latest, december)
        GROUP BY ALL
    ), forecast AS (
        SELECT {district_expr} AS distrikt, type_navn, aar, sum(vaerdi) AS vehicles
        FROM {PROJECTED_ELECTRIC}
        WHERE type_navn IN ('Personbiler', 'Varebiler')
            AND aar - (SELECT year(max(period)) FROM s) IN (0, 1)
        GROUP BY ALL
    )
    SELECT distrikt, type_navn, 'actual' AS kind, period, vehicles, NULL::double AS gap FROM actual
    UNION ALL
    SELECT distrikt, type_navn, 'forecast', make_date(aar, 12, 1), f.vehicles,
        f.vehicles - a.vehicles
    FROM forecast f LEFT JOIN (FROM actual WHERE period = latest) a USING (distrikt, type_navn)
    """


YEAR_END_STOCK = year_end_mix("omraade")
STOCK_YTD_CHANGE = change_since_december("omraade")
SEASONAL_PROFILE = seasonal_additions("omraade")
STOCK_VS_FORECAST = electric_vs_forecast("distrikt")

FASTEST_GROWTH_YEAR = f"""
SELECT omraade, biltype, fuel,
    year(first(period ORDER BY net_change DESC, period))::int AS fastest_year,
    max(net_change) AS fastest_change, year(max(period))::int AS latest_year,
    last(net_change ORDER BY period) AS latest_change
FROM ({STOCK_YTD_CHANGE}) GROUP BY ALL
"""

VAN_STOCK_SHARES = f"""
WITH v AS (
    SELECT omraade, period, brug, sum(vehicles)::bigint AS total,
        sum(if(fuel = 'El', vehicles, 0)) AS electric,
        sum(if(fuel IN ('Benzin', 'Diesel'), vehicles, 0)) AS fossil
    FROM ({YEAR_END_STOCK}) WHERE biltype = '4000102000' AND brug IN ('1000', '1100', '1200')
    GROUP BY ALL
)
SELECT omraade, period, v.brug, v.total AS vehicles,
    {round_pct("v.electric", "v.total")} AS electric_share,
    {round_pct("v.fossil", "v.total")} AS fossil_share,
    {round_pct("v.total", "a.total")} AS usage_share
FROM v LEFT JOIN (FROM v WHERE brug = '1000') a USING (omraade, period)
"""

STOCK_GROWTH_SINCE_BASE = f"""
SELECT distrikt, biltype, brug, base_vehicles, latest_vehicles,
    latest_vehicles - base_vehicles AS growth,
    {round_pct("growth", "base_vehicles", 2)} AS growth_pct,
    {round_pct("electric", "latest_vehicles")} AS electric_share
FROM (
    SELECT distrikt, biltype, brug,
        (sum(indhold) FILTER (tid = '2019M12'))::bigint AS base_vehicles,
        (sum(indhold) FILTER (period = latest))::bigint AS latest_vehicles,
        sum(if(period = latest AND driv = '20225', indhold, 0)) AS electric
    FROM {_STOCK_WITH_REFERENCE_DATES} WHERE driv <> '20200' AND (tid = '2019M12' OR period = latest) GROUP BY ALL
)
"""

HEADLINE_FIGURES_TEXT = f"""
WITH levels AS (
    SELECT omraade, latest, (sum(indhold) FILTER (period = latest))::bigint AS stock,
        (sum(indhold) FILTER (period = december))::bigint AS before, stock - before AS change
    FROM {_STOCK_WITH_REFERENCE_DATES} WHERE {IS_ELECTRIC_CAR} GROUP BY omraade, latest
)
SELECT omraade, coalesce(label, omraade) || ', ultimo ' || {month_label("latest")} AS heading,
    replace(format('{{:,}}', stock), ',', '.') AS stock_text,
    if(change >= 0, 'steget', 'faldet') AS direction,
    replace(format('{{:,}}', abs(change)), ',', '.') AS change_text,
    replace(format('{{:,}}', tenths // 10), ',', '.') || ',' || tenths % 10 || ' pct.' AS pct_text
FROM (SELECT *, abs({round_ratio("1000 * change", "before", 0)})::bigint AS tenths FROM levels)
LEFT JOIN codebook ON dimension = 'omraade' AND code = omraade
WHERE change IS NOT NULL
"""

MONTHLY_NET_ADDITIONS = f"""
WITH m AS {_monthly_stock("distrikt")}
SELECT m.unit AS distrikt, m.biltype, m.fuel, m.period, m.vehicles, m.net_change AS change_1,
    m.vehicles - y.vehicles AS change_12,
    {pct("change_1", "m.vehicles - change_1")} AS pct_1, {pct("change_12", "y.vehicles")} AS pct_12,
    round((m.net_change + lag(m.net_change) OVER w + lag(m.net_change, 2) OVER w) / 3)::bigint
        AS mean_3,
    m.vehicles - lag(m.vehicles) OVER w AS change_observed
FROM m LEFT JOIN m y ON y.unit = m.unit AND y.biltype = m.biltype AND y.fuel = m.fuel
    AND y.period = m.period - INTERVAL 12 MONTH
WINDOW w AS (PARTITION BY m.unit, m.biltype, m.fuel ORDER BY m.period)
"""

MONTHS_BELOW_PRIOR_YEAR = f"""
WITH m AS {_monthly_stock("distrikt")}, counts AS (
    SELECT m.unit AS distrikt, m.biltype, m.fuel,
        count(m.net_change + y.net_change)::int AS months_compared,
        (count(*) FILTER (m.net_change < y.net_change))::int AS months_below
    FROM m LEFT JOIN m y ON y.unit = m.unit AND y.biltype = m.biltype AND y.fuel = m.fuel
        AND y.period = m.period - INTERVAL 12 MONTH
    WHERE m.age = 0 GROUP BY ALL
)
SELECT *, string_split('nul en to tre fire fem seks syv otte ni ti elleve tolv', ' ')[
    months_below + 1] AS in_words
FROM counts
"""

STOCK_CHANGE_RECORDS = f"""
SELECT unit AS distrikt, biltype, fuel,
    min(net_change) AS lowest_change, first(period ORDER BY net_change, period) AS lowest_period,
    max(net_change) AS highest_change,
    first(period ORDER BY net_change DESC, period) AS highest_period
FROM {_monthly_stock("distrikt")} WHERE age <= 1 AND net_change IS NOT NULL GROUP BY ALL
"""

YEAR_END_OUTLOOK = f"""
WITH m AS (
    FROM {_monthly_stock("distrikt", "driv")} WHERE biltype = '4000101002' AND fuel = '20225'
), means AS (
    SELECT unit, month(period), {round_ratio("sum(net_change)", "count(net_change)", 0)} AS usual
    FROM m WHERE age BETWEEN 1 AND 5 AND month(period) > month(latest) GROUP BY ALL
), outlooks AS (
    SELECT unit AS distrikt, vehicles AS latest_vehicles,
        vehicles + (SELECT coalesce(sum(usual), 0) FROM means WHERE unit = m.unit)::bigint
            AS outlook,
        (SELECT sum(vaerdi) FROM {PROJECTED_ELECTRIC} p
            WHERE p.distrikt = m.unit AND type_navn = 'Personbiler' AND aar = year(m.latest))
            AS forecast
    FROM m WHERE period = latest
)
SELECT *, outlook >= forecast AS on_track FROM outlooks
"""

GROWTH_CURVE_TRACKING = f"""
WITH m AS (
    SELECT period, net_change,
        round(2467 * exp(0.1713 * (round(year(period) + (month(period) - 1) / 12, 3) - 2022)))
            ::bigint AS expected,
        round((net_change + lag(net_change) OVER w + lag(net_change, 2) OVER w) / 3)::bigint
            AS mean_3
    FROM {_monthly_stock("'all'", "driv")}
    WHERE biltype = '4000101002' AND fuel = '20225' AND year(period) <= 2026
    WINDOW w AS (ORDER BY period)
)
SELECT *, 100 * (sum(net_change) OVER w / sum(expected) OVER w - 1) AS deviation_pct
FROM m WHERE net_change IS NOT NULL AND year(period) >= 2023 WINDOW w AS (ORDER BY period)
"""

ELECTRIC_STOCK_HISTOGRAM = f"""
WITH v AS (SELECT indhold::hugeint AS x FROM {STOCK} WHERE {IS_ELECTRIC_CAR}), bins AS (
    SELECT unnest(range(1, 31))::int AS bin, low, width
    FROM (SELECT min(x) AS low, max(x) - min(x) AS width FROM v) WHERE low IS NOT NULL
)
SELECT bin, low + width * (bin - 1) / 30 AS lower_edge, low + width * bin / 30 AS upper_edge,
    (SELECT count(*) FROM v WHERE 30 * (x - low) <= width * bin
        AND (bin = 1 OR 30 * (x - low) > width * (bin - 1))) AS observations
FROM bins
"""

MUNICIPALITY_SCORECARD = f"""
WITH s AS (
    FROM {STOCK} WHERE {IS_CAR} AND driv <> '20200' QUALIFY period = max(period) OVER ()
), stock AS (
    SELECT omraade, period,
        {round_pct("sum(if(driv = '20225', indhold, 0))", "sum(indhold)")} AS stock_share
    FROM s GROUP BY ALL HAVING sum(indhold) > 0
), new_cars AS (
    SELECT omraade,
        {round_pct("sum(if(driv = '20225', indhold, 0))", "sum(indhold)")} AS new_share
    FROM {REGISTRATIONS}
    WHERE {IS_CAR} AND driv <> '20200' AND year(period) = (SELECT year(max(period)) FROM s)
    GROUP BY ALL
)
SELECT omraade, stock_share, new_share,
    (SELECT count(*) + 1 FROM stock o WHERE o.stock_share > stock.stock_share)::int AS place,
    outlets
FROM stock LEFT JOIN new_cars USING (omraade)
LEFT JOIN (SELECT omraade, period, sum(n)::bigint AS outlets FROM {OUTLETS} GROUP BY ALL)
    USING (omraade, period)
"""

SORTED_ELECTRIC_SHARES = f"""
SELECT biltype, period, list(share ORDER BY share) AS shares
FROM (
    SELECT distrikt, biltype, period,
        {pct("sum(if(driv = '20225', indhold, 0))", "sum(indhold)")} AS share
    FROM {STOCK} WHERE brug = '1000' AND driv <> '20200' GROUP BY ALL HAVING sum(indhold) > 0
)
GROUP BY ALL
"""
