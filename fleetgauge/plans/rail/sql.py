"""DuckDB SQL equivalents of the rail jobs."""

from fleetgauge.plans.deliveries.sql import FILE_CATALOG
from fleetgauge.plans.sql import (
    FILE_KEY,
    NON_EMPTY_CELLS,
    MONTH_NAMES,
    SHEET_KEY,
    SHORT_MONTH_NAMES,
    parse_decimal,
    round_ratio,
)

RAIL_SHEET_TABLES = f"""
WITH c AS (FROM {NON_EMPTY_CELLS} WHERE starts_with(folder, 'Tog/')), lines AS (
    SELECT {SHEET_KEY}, row_no, max(cell) FILTER (col_no = 1) AS label FROM c GROUP BY ALL
), blocks AS (
    SELECT *, max(row_no) FILTER (regexp_matches(label, 'Tabel [0-9]')
        OR label IN ('Bemærkninger', 'Beregningsprincipper generelt:'))
        OVER (PARTITION BY {SHEET_KEY} ORDER BY row_no) AS block
    FROM lines
), body AS (
    SELECT *, nth_value(label, 2) OVER w AS title, nth_value(label, 3) OVER w AS corner,
        nth_value(row_no, 3) OVER w AS header_row
    FROM blocks WINDOW w AS (PARTITION BY {SHEET_KEY}, block ORDER BY row_no)
    QUALIFY row_number() OVER w > 3 AND regexp_matches(first_value(label) OVER w, 'Tabel [0-9]')
), headings AS (
    SELECT {SHEET_KEY}, row_no AS header_row, col_no,
        if(cell = 'År til dato', 'aar_til_dato', cell) AS maaned
    FROM c WHERE col_no > 1 AND (cell = 'År til dato' OR list_contains({SHORT_MONTH_NAMES}, cell))
)
SELECT {SHEET_KEY}, row_no, col_no, title, corner, label, maaned, {parse_decimal("cell")} AS amount
FROM body JOIN c USING ({SHEET_KEY}, row_no) JOIN headings USING ({SHEET_KEY}, header_row, col_no)
WHERE label IS NOT NULL
"""

_DATED_PAGES = f"""(
    WITH named AS (
        SELECT DISTINCT *, regexp_extract(
            doc_name, '(' || array_to_string({MONTH_NAMES}, '|') || ') [0-9]{{4}}') AS found
        FROM report_pages
    )
    SELECT *, try_cast(found[-4:] AS int) AS aar, found[1:3] AS maaned, 1 = rank() OVER (
        PARTITION BY sender_id
        ORDER BY aar DESC, list_position({SHORT_MONTH_NAMES}, maaned) DESC, doc_name) AS newest
    FROM named WHERE found <> ''
)"""

PUNCTUALITY_TEXT_ROWS = rf"""
WITH lines AS (
    SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1)::int AS line_no
    FROM (SELECT *, string_split(page_text, chr(10)) AS parts FROM {_DATED_PAGES} WHERE page_no = 1)
)
SELECT sender_id, doc_name, line_no, aar, maaned, newest,
    if(f[1] = 'F&R', 'fjern_og_regionaltog', 's_tog') AS tog_type, {parse_decimal("f[3]")} AS pct,
    {parse_decimal("f[4]")} AS ytd_pct, {parse_decimal("f[5]")} AS target_pct
FROM (
    SELECT *, regexp_extract_all(
        split_part(replace(replace(line, ' %', ''), ',', '.'), ' CVR', 1), '[^ \t]+') AS f
    FROM lines WHERE contains(line, 'KUNDEPUNKTLIGHED')
)
"""


def _parse_danish_number_sql(expr: str) -> str:
    return parse_decimal(f"replace(replace({expr}, '.', ''), ',', '.')")


RELIABILITY_PAGE_ROWS = rf"""
WITH pages AS (
    SELECT *, [regexp_extract_all(line, '[^ \t]+')
        FOR line IN string_split(replace(page_text, '-' || chr(10), '-'), chr(10))
        IF trim(line, ' ' || chr(9)) <> ''] AS parts
    FROM {_DATED_PAGES} WHERE page_no = 8
)
SELECT sender_id, doc_name, line_no, aar, maaned, newest,
    CASE f[1] WHEN 'DD-' THEN 'Dobbeltdækkere' WHEN 'IC1-' THEN 'IC1-vogne'
        WHEN 'S-tog' THEN 'SA/SE' ELSE f[1] END AS type_navn,
    {_parse_danish_number_sql("f[2]")} AS km_12m, {_parse_danish_number_sql("f[3]")} AS km,
    {_parse_danish_number_sql("f[4]")} AS km_goal, {_parse_danish_number_sql("f[5]")} AS million_km
FROM (SELECT *, unnest(parts) AS f, generate_subscripts(parts, 1)::int AS line_no FROM pages)
WHERE line_no BETWEEN 5 AND 12 AND len(f) >= 2
"""

_YEARLY_VALUES = f"""(
    SELECT *, year(as_of)::int AS aar,
        (amount::varchar::decimal(28, 10) * 1000000000)::hugeint AS billionths
    FROM ({RAIL_SHEET_TABLES}) JOIN ({FILE_CATALOG}) USING ({FILE_KEY}) WHERE last_of_year
)"""

RAIL_PUNCTUALITY_ETL = rf"""
WITH kept AS (
    SELECT *, regexp_replace(trim(regexp_replace(
        if(aar >= 2024, regexp_replace(label, '\pP', '', 'g'), label), '[0-9]', '', 'g'), ' '),
        ' +', ' ', 'g') AS metric
    FROM {_YEARLY_VALUES}
    WHERE title IS NOT NULL AND sheet = if(aar < 2017, 'Kunderettidighed', 'Kundepunktlighed')
        AND (aar < 2024 OR amount IS NOT NULL
            AND (label = 'Kundepunktlighed (2:59)' OR contains(label, 'Kontraktkrav')))
), candidates AS (
    SELECT sender_id, regexp_replace(replace(regexp_replace(lower(title), '[- ]', '_', 'g'),
        '__', '_'), 'tog\pL+', 'tog', 'g') AS tog_type,
        if(metric = 'Kunderettidighed', 'Kundepunktlighed', metric) AS type_navn, aar, maaned,
        {round_ratio("billionths", "1000000000", 1)} AS pct, 'workbook' AS source
    FROM kept
    UNION ALL
    SELECT sender_id, tog_type, 'Kundepunktlighed', aar, maaned, pct, 'text'
    FROM ({PUNCTUALITY_TEXT_ROWS}) WHERE newest
)
FROM candidates QUALIFY 1 = row_number() OVER (
    PARTITION BY sender_id, tog_type, type_navn, aar, maaned
    ORDER BY pct IS NULL, source DESC, pct DESC)
"""

RAIL_RELIABILITY_ETL = f"""
WITH candidates AS (
    SELECT sender_id, label AS type_navn, aar, maaned,
        {round_ratio("billionths", "1000000000", 0)} AS km,
        if(aar < 2024, 't_' || replace(regexp_replace(
            lower(string_split(corner, chr(10))[2]), '[-,&. ]', '_', 'g'), '__', '_'), NULL)
            AS tog_type,
        'workbook' AS source
    FROM {_YEARLY_VALUES}
    WHERE sheet = 'Km mellem hændelser' AND (aar < 2024 OR amount IS NOT NULL)
    UNION ALL
    SELECT sender_id, type_navn, aar, maaned, km, NULL, 'text'
    FROM ({RELIABILITY_PAGE_ROWS}) WHERE newest
)
FROM candidates QUALIFY 1 = row_number() OVER (
    PARTITION BY sender_id, type_navn, aar, maaned
    ORDER BY km IS NULL, source DESC, km DESC, tog_type NULLS LAST)
"""

RAIL_RATES_EXPORT = f"""
SELECT operator_id, row_number() OVER (PARTITION BY operator_id ORDER BY tog_type, type_navn, aar,
    list_position({SHORT_MONTH_NAMES} || ['aar_til_dato'], maaned), maaned, vaerdi) AS line_no,
    tog_type, type_navn, aar, maaned, vaerdi
FROM rail_rates WHERE dataset = 'punktlighed'
"""


def punctuality_month_ctes(rates_table: str = "rail_rates") -> str:
    """Build the CTEs ``p`` (one value per series and month) and ``anchors``."""
    return f"""p AS (
        SELECT operator_id, tog_type, type_navn, aar,
            list_position({SHORT_MONTH_NAMES}, maaned)::int AS month_no, max(vaerdi) AS pct
        FROM {rates_table}
        WHERE dataset = 'punktlighed' AND tog_type IS NOT NULL AND isfinite(vaerdi)
            AND month_no IS NOT NULL
        GROUP BY ALL
    ), anchors AS (
        SELECT operator_id, aar, month_no,
            row_number() OVER (PARTITION BY operator_id ORDER BY aar DESC, month_no DESC) AS nth
        FROM p WHERE tog_type = 'fjern_og_regionaltog' AND type_navn = 'Kundepunktlighed'
    )"""


RAIL_TARGET_BREACHES = f"""
WITH {punctuality_month_ctes()}
SELECT operator_id, tog_type, if(nth <= 12, 'last_12', 'previous_12') AS span,
    count(*)::int AS months, avg(p.pct) AS mean_pct, count(t.pct)::int AS months_compared,
    (count(*) FILTER (p.pct < t.pct))::int AS breaches
FROM p JOIN anchors USING (operator_id, aar, month_no)
LEFT JOIN (FROM p WHERE type_navn = 'Kontraktkrav') t USING (operator_id, tog_type, aar, month_no)
WHERE nth <= 24 AND p.type_navn = 'Kundepunktlighed' GROUP BY ALL
"""

_RELIABILITY = f"""(
    SELECT operator_id, if(type_navn = 'IC1-vogne', 'IC1', type_navn) AS stock_type, aar, maaned,
        list_position({SHORT_MONTH_NAMES}, maaned)::int AS month_no,
        aar::bigint * 12 + month_no AS serial, max(vaerdi) AS km
    FROM rail_rates WHERE dataset = 'mdbf' AND isfinite(vaerdi) GROUP BY ALL
)"""

RAIL_RELIABILITY_RECENT = f"""
WITH v AS {_RELIABILITY}, newest AS (
    SELECT DISTINCT operator_id, aar, month_no, serial FROM v
    QUALIFY serial = max(serial) OVER (PARTITION BY operator_id)
)
SELECT operator_id, stock_type, n.aar, n.month_no,
    max(km) FILTER (v.serial = n.serial) AS km_latest,
    max(km) FILTER (v.serial = n.serial - 1) AS km_previous,
    max(km) FILTER (maaned = 'aar_til_dato' AND v.aar = n.aar - 1) AS km_last_year
FROM v JOIN newest n USING (operator_id)
GROUP BY ALL HAVING coalesce(km_latest, km_previous, km_last_year) IS NOT NULL
"""

RAIL_RELIABILITY_ROLLING = f"""
SELECT operator_id, stock_type, aar, month_no, km, sum(km) OVER w AS km_running,
    if(lag(serial, 11) OVER w = serial - 11, avg(km) OVER (w ROWS 11 PRECEDING), NULL) AS km_mean_12
FROM {_RELIABILITY} WHERE month_no IS NOT NULL
WINDOW w AS (PARTITION BY operator_id, stock_type ORDER BY serial)
"""
