"""Shared SQL fragments for the DuckDB reference queries that validate the jobs' results.

The queries hard-code their own codes and labels, and round with integer arithmetic, so that they
share no bugs with the Spark code they are compared to. Each input table is a view of the same name.
"""

MONTH_NAMES = (
    "['januar', 'februar', 'marts', 'april', 'maj', 'juni', "
    "'juli', 'august', 'september', 'oktober', 'november', 'december']"
)
SHORT_MONTH_NAMES = "['jan', 'feb', 'mar', 'apr', 'maj', 'jun', 'jul', 'aug', 'sep', 'okt', 'nov', 'dec']"


def is_valid_month_code(column: str) -> str:
    return f"regexp_full_match({column}, '[0-9]{{4}}M(0[1-9]|1[0-2])')"


def month_code_to_date(code: str) -> str:
    return f"make_date(try_cast({code}[1:4] AS int), try_cast({code}[6:7] AS int), 1)"


def year_start(date_expr: str) -> str:
    return f"make_date(year({date_expr}), 1, 1)"


def month_label(date_expr: str) -> str:
    return f"({MONTH_NAMES}[month({date_expr})] || ' ' || year({date_expr}))"


def snapshot_label(date_expr: str) -> str:
    return f"if(month({date_expr}) = 12, year({date_expr})::varchar, {month_label(date_expr)})"


def parse_count(text: str) -> str:
    """Build SQL that casts a string of one to nine digits to bigint, and anything else to 0."""
    return (
        f"if(regexp_full_match({text}, '[0-9]{{1,9}}'), try_cast({text} AS bigint), 0)"
    )


def parse_decimal(text: str) -> str:
    return f"if(regexp_full_match({text}, '[0-9]+([.][0-9]+)?'), try_cast({text} AS double), NULL)"


def pct(numerator: str, denominator: str) -> str:
    return f"(100 * ({numerator})::double / nullif({denominator}, 0))"


def round_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for a ratio of integers, rounded half to even; null if the denominator is zero."""
    scale = 10**digits
    divisor = f"nullif(abs({denominator})::hugeint, 0)"
    dividend = f"(2 * {scale} * abs({numerator})::hugeint + {divisor})"
    rounded = f"{dividend} // (2 * {divisor}) - ({dividend} % (4 * {divisor}) = 2 * {divisor})::int"
    return f"(sign({numerator}) * sign({denominator}) * ({rounded}))::double / {scale}"


def round_pct(numerator: str, denominator: str, digits: int = 1) -> str:
    return round_ratio(f"100 * ({numerator})", denominator, digits)


def clean_cube(cube: str) -> str:
    """Select a cube's distinct valid rows, adding ``period``, ``fuel_label`` and ``fuel`` group."""
    return f"""(
        SELECT c.*, {month_code_to_date("tid")} AS period, b.label AS fuel_label,
            CASE WHEN b.label IN ('Benzin', 'Diesel', 'El', 'Drivmidler i alt') THEN b.label
                WHEN contains(b.label, 'hybrid') THEN 'Plug-in-hybrid'
                ELSE 'Øvrige drivmidler' END AS fuel
        FROM (SELECT DISTINCT * FROM {cube} WHERE indhold IS NOT NULL AND {is_valid_month_code("tid")}) c
        LEFT JOIN codebook b ON b.dimension = 'driv' AND b.code = c.driv
    )"""


def with_year_buckets(
    relation: str, date_col: str, latest_of: str | None = None
) -> str:
    """Add a yearly ``bucket`` to each row, and repeat the latest date's rows as a second bucket."""
    return f"""(
        SELECT *, 'year' AS kind, {year_start(date_col)} AS bucket FROM {relation}
        UNION ALL
        SELECT *, 'latest', {date_col} FROM {relation}
        WHERE {date_col} = (SELECT max({date_col}) FROM {latest_of or relation})
    )"""


STOCK = clean_cube("stock_cube")
REGISTRATIONS = clean_cube("registration_cube")

IS_CAR = "biltype = '4000101002' AND brug = '1000'"
IS_ELECTRIC_CAR = f"{IS_CAR} AND driv = '20225'"

NON_EMPTY_CELLS = """(
    SELECT * REPLACE (trim(cell, ' ') AS cell) FROM sheet_cells WHERE trim(cell, ' ') <> ''
)"""
FILE_KEY = "sender_id, folder, file_name"
SHEET_KEY = f"{FILE_KEY}, sheet"


def electric_headlines(
    counts: str, date_col: str, base_year: int, sender: str = "sender_id"
) -> str:
    return f"""
    SELECT *, {round_pct("electric", "total")} AS electric_share
    FROM (
        SELECT {sender} AS sender_id, scope, sum(n)::bigint AS total,
            sum(if(fuel = 'El', n, 0))::bigint AS electric
        FROM (
            SELECT *, unnest(['this_year', 'last_year', 'base_year', 'latest_period']) AS scope,
                vehicles * unnest([year({date_col}) = year(latest), year({date_col}) = year(latest) - 1,
                    year({date_col}) = {base_year}, {date_col} = latest])::int AS n
            FROM (SELECT *, max({date_col}) OVER () AS latest FROM {counts})
        )
        GROUP BY ALL
    )
    """


def electric_stock_headlines(stock: str, key: str, base_year: int) -> str:
    """Build the stock headline query. ``stock`` must have one snapshot per ``key`` and year."""
    return f"""
    WITH y AS (
        SELECT {key}, year(as_of) AS aar, max(as_of) AS counted, sum(vehicles)::bigint AS total,
            sum(if(fuel = 'El', vehicles, 0))::bigint AS electric
        FROM {stock} GROUP BY ALL
    ), wanted AS (
        SELECT {key}, unnest(['this_year', 'last_year', 'base_year', 'latest_period']) AS scope,
            unnest([now, now - 1, {base_year}, own]) AS aar
        FROM (SELECT {key}, max(aar) AS own, max(max(aar)) OVER () AS now FROM y GROUP BY {key})
    )
    SELECT {key}, scope, counted AS as_of, total, electric,
        {round_pct("electric", "total")} AS electric_share
    FROM wanted LEFT JOIN y USING ({key}, aar)
    """
