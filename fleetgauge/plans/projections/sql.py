"""DuckDB SQL equivalents of the projection jobs."""

from fleetgauge.plans.sql import STOCK, pct

VALID_PROJECTIONS = "(FROM projections WHERE aar IS NOT NULL AND isfinite(vaerdi))"

PROJECTED_ELECTRIC = f"""(
    FROM {VALID_PROJECTIONS} WHERE file_name = 'bestand_kf25.csv' AND drivmiddel = 'El'
)"""

PROJECTION_CHART_SERIES = f"""
WITH totals AS (
    SELECT distrikt, type_navn, regexp_replace(trim(drivmiddel, ' '), ' +', ' ', 'g') AS fuel, aar,
        sum(vaerdi) AS vehicles
    FROM {VALID_PROJECTIONS}
    WHERE file_name = 'bestand_kf25.csv' AND type_navn IS NOT NULL AND fuel <> 'Total' GROUP BY ALL
)
SELECT distrikt, type_navn, fuel, aar,
    list_position(['Øvrige', 'Gas', 'Diesel', 'Benzin', 'Brint', 'Plug-in Hybrid', 'El'], fuel)::int
        AS fuel_rank,
    vehicles,
    CASE WHEN peak >= 1000000 THEN 1000000 WHEN peak >= 1000 THEN 1000 ELSE 1 END AS unit,
    CASE unit WHEN 1000000 THEN 'mio.' WHEN 1000 THEN 'tus.' END AS unit_label,
    vehicles / unit AS scaled
FROM (SELECT *, max(vehicles) OVER (PARTITION BY distrikt, type_navn) AS peak FROM totals)
"""

EMISSION_REDUCTION = f"""
WITH totals AS (
    SELECT distrikt, sektor, aar, sum(vaerdi) AS tonnes FROM {VALID_PROJECTIONS}
    WHERE file_name = 'udledninger_kf25.csv' AND type_navn = 'Total' AND sektor IS NOT NULL
    GROUP BY ALL
), bases AS (
    SELECT distrikt, sektor, tonnes AS base FROM totals WHERE aar = (SELECT min(aar) FROM totals)
)
SELECT distrikt, sektor, aar, tonnes,
    {pct("tonnes", "sum(tonnes) OVER (PARTITION BY distrikt, aar)")} AS share,
    {pct("base - tonnes", "base")} AS reduction_pct
FROM totals LEFT JOIN bases USING (distrikt, sektor)
"""

PROJECTION_EDITION_REVIEW = f"""
WITH projected AS (
    SELECT distrikt, type_navn, regexp_replace(trim(drivmiddel, ' '), ' +', ' ', 'g') AS fuel, aar,
        sum(vaerdi) FILTER (file_name = 'bestand_kf24.csv') AS old_vehicles,
        sum(vaerdi) FILTER (file_name = 'bestand_kf25.csv') AS new_vehicles
    FROM {VALID_PROJECTIONS}
    WHERE file_name IN ('bestand_kf24.csv', 'bestand_kf25.csv') AND type_navn IS NOT NULL
        AND fuel <> 'Total'
    GROUP BY ALL
), observed AS (
    SELECT distrikt, year(period) AS aar, sum(indhold)::bigint AS actual,
        CASE biltype WHEN '4000101002' THEN 'Personbiler' WHEN '4000102000' THEN 'Varebiler' END
            AS type_navn,
        CASE WHEN fuel_label IN ('Benzin', 'Diesel', 'El') THEN fuel_label
            WHEN contains(fuel_label, 'hybrid') THEN 'Plug-in Hybrid' ELSE 'Øvrige' END AS fuel
    FROM {STOCK} WHERE brug = '1000' AND driv <> '20200' AND month(period) = 12 GROUP BY ALL
)
SELECT *, new_vehicles / nullif(old_vehicles, 0) AS new_to_old,
    old_vehicles / nullif(actual, 0) AS old_to_actual,
    new_vehicles / nullif(actual, 0) AS new_to_actual
FROM projected LEFT JOIN observed USING (distrikt, type_navn, fuel, aar)
"""
