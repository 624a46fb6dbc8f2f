"""DuckDB SQL equivalents of the delivery jobs."""

from fleetgauge.plans.sql import FILE_KEY, NON_EMPTY_CELLS, SHEET_KEY


def column_name(header: str) -> str:
    underscored = f"regexp_replace(upper({header}), '[ ,./()-]', '_', 'g')"
    transliterated = (
        f"replace(replace(replace({underscored}, 'Å', 'AA'), 'Æ', 'AE'), 'Ø', 'OE')"
    )
    return f"replace({transliterated}, '__', '_')"


def _parse_date_sql(expr: str, date_format: str) -> str:
    return f"if({expr} LIKE '%0000', NULL, try_strptime({expr}, '{date_format}')::date)"


FILE_CATALOG = f"""
WITH named AS (
    SELECT DISTINCT {FILE_KEY},
        CASE WHEN starts_with(folder, 'Tog/') THEN 'rail' WHEN folder = 'Personbil' THEN 'import'
            WHEN contains(file_name, 'Bestand') THEN 'stock'
            WHEN contains(file_name, 'Nyregistreringer') THEN 'registrations'
            ELSE 'other' END AS file_kind,
        CASE WHEN contains(file_name, 'lette') THEN 'lette'
            WHEN contains(file_name, 'tunge') THEN 'tunge' ELSE 'samlet' END AS weight,
        [replace(d, '.', '-') FOR d IN
            regexp_extract_all(file_name, '[0-9]{{2}}[-.][0-9]{{2}}[-.][0-9]{{4}}')] AS found,
        regexp_extract(file_name, '[0-9]{{2}} [0-9]{{4}}') AS month_found
    FROM (SELECT DISTINCT {FILE_KEY} FROM sheet_cells)
), dated AS (
    SELECT {FILE_KEY}, file_kind, weight,
        if(file_kind = 'rail', NULL, {_parse_date_sql("found[1]", "%d-%m-%Y")}) AS date_from,
        CASE file_kind WHEN 'rail' THEN last_day({_parse_date_sql("month_found", "%m %Y")})
            WHEN 'stock' THEN date_from ELSE {_parse_date_sql("found[2]", "%d-%m-%Y")} END AS as_of
    FROM named
)
SELECT *, as_of IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY sender_id, folder, file_kind, weight, year(as_of)
    ORDER BY as_of DESC, file_name) AS last_of_year
FROM dated
"""

HEADER_INVENTORY = f"""
WITH headers AS (
    SELECT *, {column_name("cell")} AS base_name FROM {NON_EMPTY_CELLS}
    QUALIFY row_no = CASE folder
        WHEN 'Personbil' THEN min(row_no) FILTER (col_no = 2) OVER (PARTITION BY {SHEET_KEY})
        WHEN 'Lastbil' THEN 10
        WHEN 'Bus' THEN if(contains(file_name, 'Nyregistreringer'), 11, 10) END
), named AS (
    SELECT *, if(count(*) OVER (PARTITION BY {SHEET_KEY}, base_name) > 1,
        base_name || '_' || col_no, base_name) AS column_name
    FROM headers
)
SELECT folder, column_name, count(*) AS occurrences, count(DISTINCT sender_id) AS senders,
    count(DISTINCT cell) AS spellings, min(col_no) AS min_col, max(col_no) AS max_col
FROM named GROUP BY ALL
"""
