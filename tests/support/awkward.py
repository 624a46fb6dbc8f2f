"""Generate small input tables that consist mostly of edge cases.

All data is synthetic, including the corrupt files and OCR errors. Counts are small so that ties,
zero totals and .5 rounding boundaries are common.
"""

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from tests.support.tables import CARS, DIESEL, ELECTRIC, PETROL, TOTAL, VANS, sheet
from tests.support.workbooks import workbook

NAN, INFINITY = float("nan"), float("inf")
MONTHS = "jan feb mar apr maj jun jul aug sep okt nov dec".split()
INVALID_MONTH_CODES = [
    "2099M13",
    "2099M00",
    "2099M1",
    "2099M01 ",
    "2099M01\n",
    "+209M01",
    "２０９９M01",
    "",
]
VEHICLES = [-1, 0, 1, 1, 2, 3, 5, 8, 15, 1250]
COUNTS = [
    *"0011235",
    "15",
    " 7 ",
    "007",
    "1.0",
    "-1",
    "x",
    "1234567890",
    "٣",
    "4\n",
    " ",
    None,
]
FUELS = [
    "El",
    " El",
    "Elektrisk",
    "el",
    "PHEV El",
    "El PHEV",
    "Diesel",
    "Diesel (MHEV)",
    "Gas",
]
FUELS += ["Benzin", "Benzin (MHEV)", "Total for rapport", "Total", " ", None]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    latest_month = 2025 * 12 + [4, 11, 0, 7][seed % 4]
    stock = _generate_cube(rng, latest_month)
    return {
        "stock_cube": stock,
        "registration_cube": _generate_cube(rng, latest_month - seed % 3),
        "cube_revisions": _generate_revisions(rng, stock),
        "sheet_cells": _generate_sheet_cells(rng),
        "workbook_files": _generate_workbook_files(rng),
        "report_pages": _generate_report_pages(rng),
        "rail_rates": _generate_rail_rates(rng),
        "charger_outlets": _generate_charger_outlets(rng, latest_month),
        "projections": _generate_projections(rng),
        "run_log": _generate_run_log(rng, latest_month),
        "link_pages": [("https://a.example/x", "<a href=/1.pdf>"), ("b", None)],
    }


def _month_code(month_index: int) -> str:
    return f"{month_index // 12}M{month_index % 12 + 1:02d}"


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2025, 1, rng.randint(1, 3), microsecond=rng.choice([0, 250]))


def _with_copies(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_cube(rng: Random, latest_month: int) -> list[tuple]:
    fuels = [TOTAL, PETROL, DIESEL, ELECTRIC, "20241", "20242", "20254", "99999"]
    markets = [(CARS, "1000"), ("7", "1000")]
    markets += [(VANS, usage) for usage in ("1000", "1100", "1200", "9")]
    rows = []
    for district, (vehicle_type, usage), fuel in product(range(1, 6), markets, fuels):
        coverage = rng.choice([0, 0.05, 0.5, 0.95, 1, 1])
        end_month = latest_month - rng.choice([0, 0, 0, 1, 14])
        codes = [
            _month_code(m)
            for m in range(2018 * 12 + 10, end_month + 1)
            if rng.random() < coverage
        ]
        for code in [*codes, rng.choice(INVALID_MONTH_CODES)]:
            # District 5 moves to another municipality in 2023.
            in_first_area = district <= 2 or (district == 5 and code < "2023M07")
            area = "001" if in_first_area else f"00{district - 1}"
            count = None if rng.random() < 0.03 else rng.choice(VEHICLES)
            rows.append(
                (
                    district,
                    area,
                    vehicle_type,
                    usage,
                    fuel,
                    code,
                    count,
                    _random_timestamp(rng),
                )
            )
    suppressed_month_row = (
        1,
        "001",
        CARS,
        "1000",
        ELECTRIC,
        _month_code(latest_month + 2),
        None,
        _random_timestamp(rng),
    )
    return _with_copies(rng, [*rows, suppressed_month_row])


def _generate_revisions(rng: Random, stock: list[tuple]) -> list[tuple]:
    cell_keys = [row[:6] for row in rng.sample(stock, 150)]
    cell_keys += [(*key[:5], "2026M09") for key in cell_keys[:20]]
    rows = [
        (*key, rng.choice([None, 0, 1, 2]), _random_timestamp(rng))
        for key in cell_keys * 2
    ]
    return _with_copies(rng, rows)


def _random_date_text(rng: Random) -> str:
    dates = [
        "31-12-2023",
        "31.12.2024",
        "15-12-2024",
        "31-10-2024",
        "30-06-2024",
        "30.06-2025",
    ]
    return rng.choice(
        [*dates, *dates, "29-06-2025", "31-12-2019", "31-02-2024", "1-1-2024"]
    )


def _table(rng: Random, header_row: int, columns: dict[str, list]) -> dict[int, list]:
    """Generate a table with shuffled columns, sometimes duplicated, dropped or shifted down a row."""
    names = [name for name in columns if rng.random() < 0.93]
    names += rng.choices([*columns, None], k=rng.randint(0, 2))
    rng.shuffle(names)
    header_row += rng.random() < 0.07
    headers = [name and rng.choice([name, name.upper(), f" {name} "]) for name in names]
    body = {
        header_row + offset: [rng.choice(columns.get(name, COUNTS)) for name in names]
        for offset in rng.sample(range(1, 12), rng.randint(0, 9))
    }
    return {
        1: ["Banner"],
        8: ["Drivkraft", "El"],
        header_row: headers,
        **body,
        30: [" "],
    }


def _generate_register_sheets(rng: Random):
    body_types = [
        "Nr.",
        "Tank",
        "Lukket kasse",
        "Køleanlæg",
        "Lad (åben), m/kran",
        "Total",
    ]
    trucks = {"Drivkraft": FUELS, **dict.fromkeys(body_types, COUNTS)}
    usages = [
        "Buskørsel",
        "Rutekørsel ",
        "Særlig anvendelse",
        "Privat buskørsel",
        "all",
        None,
    ]
    buses = {"Drivkraft": FUELS, "Anvendelse": usages}
    quarters = [
        "4. kvartal 2021",
        "2. kvartal 2024",
        "4. kvartal 2024",
        "2. kvartal 2025",
    ]
    quarters = dict.fromkeys([*quarters, "5. kvartal 2024", "Total"], COUNTS)
    for _ in range(14):
        weight = rng.choice(["lette", "tunge", "tunge lette", ""])
        period_suffix = f"{_random_date_text(rng)} - {_random_date_text(rng)}{rng.choice(['', ' (2)', '_kopi'])}.xlsx"
        yield "Lastbil", f"Bestand {weight} {_random_date_text(rng)}.xlsx", _table(
            rng, 10, trucks
        )
        yield "Lastbil", f"Nyregistreringer {weight}, {period_suffix}", _table(
            rng, 10, trucks
        )
        yield "Bus", f"Bestand {_random_date_text(rng)}.xlsx", _table(
            rng, 10, buses | {"Bestand": COUNTS}
        )
        yield "Bus", f"Nyregistreringer, {period_suffix}", _table(
            rng, 11, buses | quarters
        )
        header_row = rng.randint(1, 6)
        rows = [["1", rng.choice(FUELS), rng.choice(COUNTS)] for _ in range(8)]
        rows.insert(0, ["Nr.", "Drivkraft", "Antal", "Andel", "antal"])
        yield "Personbil", f"Import, {period_suffix}", {1: ["Banner"]} | dict(
            enumerate(rows, header_row)
        )
    yield "Lastbil", "Læs mig 31-12-2024 31-12-2025.xlsx", _table(rng, 10, trucks)
    yield "Andet", "Bestand 31-12-2030.xlsx", _table(rng, 10, trucks)


def _generate_stacked_sheet(rng: Random) -> dict[int, list]:
    titles = [
        "Fjern- og regionaltogstrafik",
        "S-tog",
        "S-TOGSTRAFIK",
        "Nær - - togære",
        None,
    ]
    corner_cells = [
        "Litra\nFjern- & Regionaltog",
        "Litra\nS-tog\nmere",
        "Pct.",
        "Litra\n",
        None,
    ]
    labels = [
        "Kundepunktlighed",
        "Kundepunktlighed (2:59)",
        "Kunderettidighed  1",
        "IC3",
        "2024",
    ]
    labels += ["Kontraktkrav 2025*", "Kontraktkrav «ny» + 1", 'A;"b"\r\nc', None]
    values = ["73.45", "71.55", "80", "2.5", "3.5", "0.05", "1,5", "1.", "-", " ", None]
    noise_rows = [["Bemærkninger"], ["Beregningsprincipper generelt:"], ["Se Tabel 7"]]
    noise_rows += [[" "], [None, "x"]]
    rows = []
    for table_no in range(rng.randint(1, 3)):
        headers = rng.choices([*MONTHS[:5], "År til dato", "Jan", "Note", None], k=6)
        rows += [[f"Tabel {table_no}"], [rng.choice(titles), "."]]
        rows += [[rng.choice(corner_cells), *headers]]
        rows += [[rng.choice(labels), *rng.choices(values, k=7)] for _ in range(5)]
    for noise_row in rng.sample(noise_rows, rng.randint(0, 2)):
        rows.insert(rng.randrange(len(rows)), noise_row)
    return {2 * i: row for i, row in enumerate(rows, start=1)}


def _generate_sheet_cells(rng: Random) -> list[tuple]:
    sheets = {}
    for sender in (1, 2, 9):
        for folder, file_name, rows in _generate_register_sheets(rng):
            sheets[sender, folder, file_name, rng.choice(["Rapport", "Ark2"])] = rows
        for year, month in product((2016, 2017, 2023, 2024, 2025), ("03", "05", "13")):
            folder = rng.choice([f"Tog/{year}", f"Tog/{year}", "Tog/"])
            for name in ("Kundepunktlighed", "Kunderettidighed", "Km mellem hændelser"):
                sheets[sender, folder, f"Data {month} {year}.xlsx", name] = (
                    _generate_stacked_sheet(rng)
                )
    cells = [
        cell
        for (sender, folder, file_name, name), rows in sheets.items()
        for cell in sheet(folder, file_name, rows, sender, name)
    ]
    blank_sheet_cell = (9, "Bus", "Bestand 31-08-2025.xlsx", "Rapport", 10, 1, None)
    return rng.sample([*cells, blank_sheet_cell], len(cells) + 1)


def _generate_workbook_files(rng: Random) -> list[tuple]:
    valid_workbooks = [
        workbook(Ark=["a", " æ😀 "], Tom=[]),
        workbook(Første=["b"], Anden=["c", "", "d"]),
    ]
    contents = [
        *valid_workbooks,
        *valid_workbooks,
        workbook(Tom=[""]),
        valid_workbooks[0][:200],
        b"",
        b"lock",
        None,
    ]
    files = [
        (9, "Bus", "Bestand 31-08-2025.xlsx"),
        (1, "Andet", "Bestand 31-12-2030.xlsx"),
    ]
    files += [(3, "Bus", f"Ny {i}.xlsx") for i in range(4)]
    rows = [
        (*file, datetime(2025, 9, day), rng.choice(contents))
        for file in files
        for day in range(1, rng.randint(2, 4))
    ]
    return _with_copies(rng, rows)


def _generate_report_pages(rng: Random) -> list[tuple]:
    def generate_line(labels: list[str], values: list[str]) -> str:
        fields = [rng.choice(labels), *rng.choices(values, k=rng.randint(0, 5))]
        return rng.choice([" ", "\t", "  "]).join(fields)

    series = ["F&R KUNDEPUNKTLIGHED", " S-TOG KUNDEPUNKTLIGHED", "KUNDEPUNKTLIGHED"]
    series += ["F&R Andet", ""]
    percentages = ["81,3 %", "90 %", "7O,1 %", "75,0%", "66.6", "CVR 1"]
    stock_types = ["IC3", "DD-\n", "IC1-", " S-tog", "vogne", "", "\t"]
    distances = ["23.400", "1,9", "1.000.000,5", "2,", "l8.000", "-"]
    file_names = [
        "Tal for maj 2025.pdf",
        "Tal for maj 2025 rettet.pdf",
        "april 2025, juni 2026.pdf",
    ]
    file_names += ["Tal for Juni 2025.pdf", "december 2024.pdf", "Udkast.pdf"]
    rows = []
    for sender, file_name in product((1, 2, 8), file_names):
        front_page = "\n".join(generate_line(series, percentages) for _ in range(6))
        table_page = "\n".join(
            generate_line(stock_types, distances) for _ in range(rng.randint(3, 18))
        )
        for page_no, text in ((1, front_page), (2, front_page), (8, table_page)):
            if rng.random() < 0.8:
                rows.append(
                    (sender, file_name, page_no, text if rng.random() < 0.9 else None)
                )
    return _with_copies(rng, rows)


def _generate_rail_rates(rng: Random) -> list[tuple]:
    dataset_metrics = [
        ("punktlighed", metric)
        for metric in ("Kundepunktlighed", "Kontraktkrav", "Andet")
    ]
    dataset_metrics += [("mdbf", stock) for stock in ("IC1", "IC1-vogne", "EB")]
    values = [74.0, 74.5, 75.0, 76.25] * 8 + [None, NAN, INFINITY, -INFINITY]
    rows = []
    for operator, (dataset, metric) in product(range(1, 5), dataset_metrics):
        for series in ["fjern_og_regionaltog", "s_tog", ' æ;"b"\r\n', "", None][
            operator // 4 :
        ]:
            coverage = rng.choice([0.05, 0.5, 1])
            for year, month in product(
                range(2013, 2026), [*MONTHS, "aar_til_dato", "Jan", None]
            ):
                is_future = year == 2025 and month in MONTHS[operator * 3 - 2 :]
                if not is_future and rng.random() < coverage * (
                    1 if year > 2021 else 0.3
                ):
                    value = rng.choice(values)
                    rows.append((operator, dataset, series, metric, year, month, value))
    return _with_copies(rng, rows)


def _generate_charger_outlets(rng: Random, latest_month: int) -> list[tuple]:
    bands = [
        "A 0-22kW",
        "B 23-49kW",
        "C 50-99kW",
        "D 100-149kW",
        "E 150- kW",
        "E 150-kW",
        None,
    ]
    last_months = {
        "main": latest_month - 2,
        "supplement": latest_month,
        "Main": latest_month + 1,
    }
    rows = []
    for _ in range(1500):
        export = rng.choice(["main", "main", "supplement", "Main"])
        year, month = divmod(
            last_months[export] - rng.randint(0, rng.choice([14, 75])), 12
        )
        month_start = datetime.combine(date(year, month + 1, 1), datetime.min.time())
        timestamp = rng.choice(
            [
                month_start,
                month_start + timedelta(27, 86399),
                month_start,
                month_start,
                None,
            ]
        )
        district = rng.randint(1, 6)
        location = (
            rng.choice(["Nord", "Uoplyst", "", None]),
            f"00{district // 2}",
            district,
        )
        band = rng.choice(bands)
        count = rng.choice(COUNTS)
        rows.append((rng.randint(1, 60), export, timestamp, *location, band, count))
    return _with_copies(rng, rows)


def _generate_projections(rng: Random) -> list[tuple]:
    files = ["bestand_kf25.csv"] * 3 + [
        "salg_kf25.csv",
        "udledninger_kf25.csv",
        "bestand_kf24.csv",
    ]
    files += ["ny, 50% [a+b]_kf25.csv", "bestand_kf25.csv.bak"]
    vehicle_types = ["Personbiler", "Varebiler", "Lastbiler", "Total"]
    vehicle_types += ["Udefinieret", "Ikke defineret", None]
    fuels = ["El", "El", "El ", "Total", "Total ", "Øvrige", " Plug-in  Hybrid"]
    fuels += ['a,"b"\r\n', "", None]
    column_choices = (
        [1, 2, 3, 7],
        files,
        ["Vej", "Sø, luft", None],
        vehicle_types,
        ["Total", "Små", None],
        fuels,
        [2024, 2025, 2026, 2027, None],
        [0.0, 1.0, -1.0, 2.5, 999.0, 1000.0, 1e6, None, NAN, INFINITY],
    )
    return _with_copies(
        rng, [tuple(map(rng.choice, column_choices)) for _ in range(3000)]
    )


def _generate_run_log(rng: Random, latest_month: int) -> list[tuple]:
    reports = ["Personbil", "Lastbil", "Bus", "Ladestander", 'bus; "ny"\n', ""]
    codes = [
        *map(_month_code, range(latest_month - 2, latest_month + 2)),
        "2025M06",
        *INVALID_MONTH_CODES[-4:],
    ]
    rows = [
        (rng.randint(1, 9), rng.choice(reports), rng.choice(codes), timestamp)
        for timestamp in [None] * 40 + [_random_timestamp(rng) for _ in range(110)]
    ]
    return _with_copies(rng, rows)
