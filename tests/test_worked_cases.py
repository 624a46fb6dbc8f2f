"""End-to-end job tests with expected rows computed by hand from ``tests.support.worked``."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cache
from pathlib import Path

import pytest

from fleetgauge.jobs import JOBS
from fleetgauge.sources.editions import OutputFolder
from tests.support.compare import assert_same_rows
from tests.support.tables import CARS, write_tables
from tests.support.worked import build_example_tables

Y2023, Y2024, Y2025 = (date(year, 1, 1) for year in (2023, 2024, 2025))
DECEMBER = date(2024, 12, 1)
FEBRUARY = date(2025, 2, 1)
END_2020 = date(2020, 12, 31)
END_2024 = date(2024, 12, 31)
END_FEBRUARY = date(2025, 2, 28)


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **build_example_tables())


@pytest.fixture(scope="module")
def rows(spark, input_dir):
    """Return a function that filters a job's output by value and optionally selects columns."""
    collect_job = cache(lambda job: JOBS[job](spark, input_dir).collect())

    def select_rows(job: str, columns: str = "", **filters) -> list[tuple]:
        matching = [
            row
            for row in collect_job(job)
            if all(row[k] == v for k, v in filters.items())
        ]
        return [
            tuple(row[name] for name in columns.split() or row.asDict())
            for row in matching
        ]

    return select_rows


def test_car_report_flows(rows):
    mix_columns = "kind period fuel vehicles share"
    assert_same_rows(
        rows("car_report", f"{mix_columns} label", figure="registration_mix"),
        [
            ("year", Y2024, "El", 1.0, 6.2, "2024"),
            ("year", Y2024, "Benzin", 15.0, 93.8, "2024"),
            ("year", Y2025, "El", 5.0, 62.5, "2025*"),
            ("year", Y2025, "Benzin", 3.0, 37.5, "2025*"),
            ("latest", FEBRUARY, "El", 3.0, 50.0, "februar 2025"),
            ("latest", FEBRUARY, "Benzin", 3.0, 50.0, "februar 2025"),
        ],
    )
    assert_same_rows(
        rows("car_report", mix_columns, figure="used_import_mix"),
        [
            ("year", Y2023, "El", 4.0, 100.0),
            ("year", Y2024, "El", 5.0, 83.3),
            ("year", Y2024, "Benzin", 1.0, 16.7),
            ("year", Y2025, "El", 2.0, 50.0),
            ("year", Y2025, "Benzin", 2.0, 50.0),
            ("latest", FEBRUARY, "El", 2.0, 100.0),
        ],
    )
    assert_same_rows(
        rows("car_report", mix_columns, figure="car_total_sales_mix"),
        [
            ("year", Y2023, "El", 4.0, 100.0),
            ("year", Y2024, "El", 6.0, 27.3),
            ("year", Y2024, "Benzin", 16.0, 72.7),
            ("year", Y2025, "El", 7.0, 58.3),
            ("year", Y2025, "Benzin", 5.0, 41.7),
            ("latest", FEBRUARY, "El", 5.0, 62.5),
            ("latest", FEBRUARY, "Benzin", 3.0, 37.5),
        ],
    )


def test_car_report_stock(rows):
    assert_same_rows(
        rows("car_report", "label fuel vehicles share", figure="year_end_stock"),
        [
            ("2023", "El", 10.0, 100.0),
            ("2024", "El", 24.0, 30.0),
            ("2024", "Benzin", 56.0, 70.0),
            ("februar 2025", "El", 29.0, 25.0),
            ("februar 2025", "Benzin", 87.0, 75.0),
        ],
    )
    assert_same_rows(
        rows("car_report", "kind period vehicles gap", figure="stock_vs_forecast"),
        [
            ("actual", DECEMBER, 24.0, None),
            ("actual", FEBRUARY, 29.0, None),
            ("forecast", date(2025, 12, 1), 40.0, 11.0),
            ("forecast", date(2026, 12, 1), 50.5, 21.5),
        ],
    )
    assert_same_rows(
        rows("car_report", "period fuel net_change", figure="stock_ytd_change"),
        [(date(2024, 2, 1), "El", 5), (FEBRUARY, "El", 5), (FEBRUARY, "Fossil", 31)],
    )
    assert_same_rows(
        rows("car_report", "kind period fuel net_change", figure="seasonal_profile"),
        [
            (kind, date(year, month, 1), "El", change)
            for kind, year in (("current", 2025), ("previous", 2024), ("mean", 2024))
            for month, change in ((1, 2), (2, 3))
        ],
    )


def test_truck_report(rows):
    registration_filters = {"figure": "truck_registration_mix", "fuel": "El"}
    assert_same_rows(
        rows("truck_report", "period segment vehicles share", **registration_filters),
        [
            (Y2024, "all", 1.0, 6.2),
            (Y2024, "lette", 1.0, 6.2),
            (Y2024, "TANK", 0.0, None),
            (Y2025, "all", 3.0, 75.0),
            (Y2025, "lette", 2.0, 100.0),
            (Y2025, "tunge", 1.0, 50.0),
            (Y2025, "TANK", 1.0, 50.0),
            *((FEBRUARY, segment, 1.0, 50.0) for segment in ("all", "tunge", "TANK")),
        ],
    )
    stock_filters = {"figure": "truck_year_end_stock", "fuel": "Diesel"}
    assert_same_rows(
        rows("truck_report", "period segment vehicles share", **stock_filters),
        [
            (END_2024, "all", 14.0, 70.0),
            (END_2024, "lette", 6.0, 50.0),
            (END_2024, "tunge", 8.0, 100.0),
            (END_2024, "TANK", 1.0, 50.0),
            (END_FEBRUARY, "all", 12.0, 75.0),
            (END_FEBRUARY, "lette", 5.0, 62.5),
            (END_FEBRUARY, "tunge", 7.0, 87.5),
            (END_FEBRUARY, "TANK", 3.0, 75.0),
        ],
    )
    assert_same_rows(
        rows("truck_report", "period vehicles gap", figure="truck_vs_forecast"),
        [
            (END_2024, 6.0, None),
            (END_FEBRUARY, 4.0, None),
            (date(2025, 12, 31), 12.0, 8.0),
        ],
    )
    assert_same_rows(
        rows("truck_report", "period fuel net_change", figure="truck_ytd_change"),
        [(END_FEBRUARY, "Diesel", -2), (END_FEBRUARY, "El", -2)],
    )


def test_truck_figures_per_sender(rows):
    assert_same_rows(
        rows("truck_headlines"),
        [
            (1, END_FEBRUARY, END_2024, 16, 4, 25.0, 50.0, 2, 2, 1, 1),
            (2, END_2024, None, 4, 4, 100.0, 100.0, None, 0, 0, 0),
        ],
    )
    assert_same_rows(
        rows("truck_ytd_change"),
        [
            (1, END_FEBRUARY, "Diesel", 12, -2, "faldet"),
            (1, END_FEBRUARY, "El", 4, 2, "steget"),
        ],
    )
    electric_filters = {"segment": "all", "fuel": "El"}
    assert_same_rows(
        rows(
            "truck_registration_mix",
            "sender_id period vehicles share",
            **electric_filters,
        ),
        [
            (1, Y2024, 1, 6.2),
            (1, Y2025, 1, 50.0),
            (1, FEBRUARY, 1, 50.0),
            (2, Y2025, 2, 100.0),
        ],
    )
    assert_same_rows(
        rows(
            "truck_year_end_stock",
            "sender_id period vehicles share",
            **electric_filters,
        ),
        [(1, END_2024, 2, 12.5), (1, END_FEBRUARY, 4, 25.0), (2, END_2024, 4, 100.0)],
    )
    assert_same_rows(
        rows(
            "truck_stock_history",
            "as_of method vehicles",
            body_type="TOTAL",
            fuel="Diesel",
        ),
        [(END_2020, "old", 9), (END_2024, "new", 14), (END_FEBRUARY, "new", 12)],
    )
    assert rows("truck_vs_forecast", "gap abs_gap", kind="forecast") == [(8.0, 8.0)]
    assert_same_rows(
        rows("truck_body_type_table"),
        [(2024, "TANK", "Tank", 0, 0, 1), (2025, "TANK", "Tank", 2, 1, 1)],
    )


def test_bus_headlines_include_lagging_senders_and_return_null_for_missing_years(rows):
    june = (date(2025, 6, 30), 16, 1, 6.2)
    march = (date(2025, 3, 31), 4, 2, 50.0)
    nulls = (None,) * 4
    expected_by_scope = {
        "this_year": [june, march, nulls],
        "last_year": [nulls, (END_2024, 3, 0, 0.0), (END_2024, 5, 5, 100.0)],
        "base_year": [(END_2020, 10, 0, 0.0), nulls, nulls],
        "latest_period": [june, march, (END_2024, 5, 5, 100.0)],
    }
    assert_same_rows(
        rows("bus_headlines", measure="stock"),
        [
            ("stock", sender_id, scope, *values)
            for scope, sender_rows in expected_by_scope.items()
            for sender_id, values in enumerate(sender_rows, start=1)
        ],
    )
    assert_same_rows(
        rows("bus_headlines", "scope total electric", measure="registrations"),
        [
            ("this_year", 8, 4),
            ("last_year", 0, 0),
            ("base_year", 0, 0),
            ("latest_period", 3, 3),
        ],
    )


def test_national_bus_stock_matches_bus_report(rows):
    this_year_filters = {
        "figure": "bus_year_end_stock",
        "segment": "all",
        "period": Y2025,
    }
    report_rows = rows("bus_report", "vehicles", **this_year_filters)
    totals = dict(
        rows("national_headlines", "scope value", figure="bus_stock", measure="total")
    )
    assert totals == {
        "this_year": 20,
        "latest_period": 20,
        "last_year": 8,
        "base_year": 10,
    }
    assert sum(bus_count for (bus_count,) in report_rows) == 20


@pytest.mark.parametrize(
    ("figure", "measure", "where", "value"),
    [
        (
            "truck_stock",
            "share_of_electric",
            {"segment": "lette", "scope": "latest_period"},
            75,
        ),
        (
            "truck_stock",
            "electric_share",
            {"segment": "tunge", "scope": "latest_period"},
            12.5,
        ),
        ("truck_stock", "total", {"segment": "all", "scope": "base_year"}, 10),
        ("truck_stock", "total", {"segment": "lette", "scope": "base_year"}, None),
        (
            "new_trucks",
            "electric_share",
            {"segment": "lette", "scope": "this_year"},
            100,
        ),
        (
            "new_trucks",
            "electric_share",
            {"segment": "tunge", "scope": "this_year"},
            50,
        ),
        (
            "new_trucks",
            "electric_share",
            {"segment": "all", "scope": "latest_period"},
            50,
        ),
        ("new_trucks", "total", {"segment": "all", "scope": "last_year"}, 16),
        ("van_usage_shares", "business_share", {"period": Y2025}, 75),
        ("van_stock_shares", "usage_share", {"brug": "1100"}, 31.2),
        ("van_stock_shares", "usage_share", {"brug": "1200"}, 68.8),
        ("used_import_growth", "growth_pct", {"period": Y2024}, 50),
        ("used_import_growth", "growth_pct", {"period": Y2023}, None),
        ("peak_sales_year", "peak_total", {}, 22),
    ],
)
def test_national_headline(rows, figure, measure, where, value):
    actual = rows(
        "national_headlines", "value", figure=figure, measure=measure, **where
    )
    assert actual == [(value,)]


def test_charger_headlines(rows):
    columns = "power_class outlets share change_1 change_12 range_growth growth_since_december"
    assert_same_rows(
        rows("charger_headlines", columns, label="februar 2025"),
        [
            ("Normallader", 16, 80.0, 5, 8, 2.5, 3.0),
            ("Lynlader", 4, 20.0, 2, None, 1.0, None),
            ("I alt", 20, 100.0, 7, 12, 3.5, 5.0),
        ],
    )


def test_used_import_headlines(rows):
    no_imports = (0, 0, None)
    assert_same_rows(
        rows("used_import_headlines"),
        [
            (1, "this_year", 2, 2, 100.0),
            (1, "last_year", 6, 5, 83.3),
            (1, "base_year", *no_imports),
            (1, "latest_period", 2, 2, 100.0),
            (2, "this_year", 2, 0, 0.0),
            *(
                (2, scope, *no_imports)
                for scope in ("last_year", "base_year", "latest_period")
            ),
        ],
    )


def test_van_stock_shares(rows):
    assert_same_rows(
        rows("van_stock_shares"),
        [
            ("001", FEBRUARY, "1000", 16, 18.8, 81.2, 100.0),
            ("001", FEBRUARY, "1100", 5, 0.0, 100.0, 31.2),
            ("001", FEBRUARY, "1200", 11, 27.3, 72.7, 68.8),
        ],
    )


def test_fastest_growth_year_breaks_ties_by_earliest_year(rows):
    assert_same_rows(
        rows("fastest_growth_year"),
        [
            ("001", CARS, "El", 2024, 5, 2025, 5),
            ("001", CARS, "Fossil", 2025, 31, 2025, 31),
        ],
    )


def test_report_period_context(rows):
    assert rows("report_period_context", rapport="Bus") == [
        (
            "Bus",
            date(2020, 12, 1),
            date(2025, 3, 1),
            date(2025, 6, 1),
            "juni 2025",
            1,
            1,
        )
    ]
    columns = "previous_period latest_period previous_districts latest_districts"
    assert rows("report_period_context", columns, rapport="Personbil") == [
        (Y2025, FEBRUARY, 2, 1)
    ]


def test_workbook_rail_report(rows):
    monthly_rows = [(2022, 1, 73.4), (2022, 2, 71.6), (2023, 2, 80.0)]
    expected_by_figure = {
        "last_12": monthly_rows,
        "year_overlay": monthly_rows,
        "same_month": monthly_rows[1:],
    }
    for figure, expected in expected_by_figure.items():
        assert_same_rows(
            rows("workbook_rail_report", "aar month_no pct", figure=figure), expected
        )


def test_registration_download_table(rows):
    assert_same_rows(
        rows(
            "registration_download_table",
            "nr periode drivmiddel antal andel",
            biltype=CARS,
        ),
        [
            (1, "2024", "Benzin", "15", "93,8"),
            (2, "2024", "El", "1", "6,2"),
            (3, "2025*", "Benzin", "3", "37,5"),
            (4, "2025*", "El", "5", "62,5"),
            (5, "februar 2025", "Benzin", "3", "50,0"),
            (6, "februar 2025", "El", "3", "50,0"),
        ],
    )


@pytest.fixture(scope="module")
def downloads(spark, input_dir, tmp_path_factory) -> dict[str, dict[str, list[str]]]:
    """Return the CSV lines of each download, keyed by report and sheet name."""
    root = tmp_path_factory.mktemp("downloads")

    def export_and_read_sheets(report: str) -> dict[str, list[str]]:
        JOBS[f"{report}_download_tables"](spark, input_dir, str(root / report))
        edition = OutputFolder(spark, str(root / report)).current()
        sheets = {}
        for name in edition.tables:
            (csv_path,) = Path(edition.table_path(name)).glob("*.csv")
            sheets[name] = csv_path.read_text(encoding="utf-8").splitlines()
        return sheets

    reports = ["car", "van", "truck", "bus", "charger"]
    with ThreadPoolExecutor() as pool:
        return dict(
            zip(reports, pool.map(export_and_read_sheets, reports), strict=True)
        )


def test_downloads_have_expected_sheet_counts(downloads):
    assert [len(sheets) for sheets in downloads.values()] == [8, 6, 10, 5, 3]


EXPECTED_SHEETS = {
    ("car", "Figur 1.2"): """år;drivmiddel;antal
        2023;El;4
        2024;Benzin;1
        2024;El;5
        2025*;Benzin;2
        2025*;El;2
        februar 2025;El;2""",
    ("car", "Figur 4"): """titel;kilde;antal
        2024;DST;24.0
        februar 2025;DST;29.0
        Forventet 2025 (KF25);KF;40.0
        Forventet 2026 (KF25);KF;50.5""",
    ("car", "Figur 5"): """år;drivmiddel;Antal;udvikling
        2024;El;15;5
        2025;Fossil biler;87;31
        2025;El;29;5""",
    ("car", "Figur 6"): """år;måned;drivmiddel;udvikling
        2020-2024 (gennemsnit);januar;El;2
        2020-2024 (gennemsnit);februar;El;3
        2024;januar;El;2
        2024;februar;El;3
        2025;januar;El;2
        2025;februar;El;3""",
    ("van", "Figur 3"): """aar;drivmiddel;antal
        2025 (februar);Diesel;13
        2025 (februar);El;3""",
    ("truck", "Figur 4"): """kilde;dato;antal
        Bilstatistik;Ultimo 2024;6.0
        Bilstatistik;Ultimo februar 2025;4.0
        KF;Forventet 2025 (KF25);12.0""",
    ("truck", "Figur 6"): """år;kassori;drivmiddel;antal;andel
        2024;Tank;El;0;
        2024;Tank;Diesel;0;
        2025;Tank;El;1;50.0
        2025;Tank;Diesel;1;50.0
        februar 2025;Tank;El;1;50.0
        februar 2025;Tank;Diesel;1;50.0""",
    ("bus", "Figur 2"): """år;drivmiddel;andel
        2025;Diesel;50.0
        2025;El;50.0
        2025 (2. Kvt);El;100.0""",
    ("charger", "Figur 1"): """Måned (ultimo);Ladepunkter;Ladepunkter (udvikling)
        feb 2024;8;
        dec 2024;10;
        jan 2025;13;3
        feb 2025;20;7""",
}


@pytest.mark.parametrize(("report", "name"), EXPECTED_SHEETS)
def test_exported_sheet_matches_expected_csv(downloads, report, name):
    assert downloads[report][name] == [
        line.strip() for line in EXPECTED_SHEETS[report, name].splitlines()
    ]
