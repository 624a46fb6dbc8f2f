"""Tests for report figures using small inputs and hand-computed expected values."""

from datetime import date, datetime

import pytest

from fleetgauge.jobs import JOBS
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    CARS,
    DIESEL,
    ELECTRIC,
    PETROL,
    TOTAL,
    cube_row,
    sheet,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

NORMAL, RAPID = "A 0-22kW", "E 150- kW"


def outlets(
    year: int, month: int, count: str, power_band: str = NORMAL, export: str = "main"
) -> tuple:
    return 1, export, datetime(year, month, 15), None, "001", 1, power_band, count


def projection_row(
    edition: str, year: int, value: float, fuel: str = "El", district: int = 1
) -> tuple:
    return (
        district,
        f"bestand_{edition}.csv",
        None,
        "Personbiler",
        "Små",
        fuel,
        year,
        value,
    )


def run(job: str, spark, tmp_path, **tables):
    return JOBS[job](spark, write_tables(tmp_path, **tables))


def test_registration_headlines(spark, tmp_path):
    latest_rows = [cube_row("2025M02", 1)] * 2 + [cube_row("2025M02", 15, PETROL)]
    earlier_rows = [cube_row("2025M01", 4, "99999"), cube_row("2025M01", 50, TOTAL)]
    rows = [
        *latest_rows,
        *earlier_rows,
        cube_row("2019M06", 3, DIESEL),
        cube_row("2025M03", None),
    ]
    result_df = run("registration_headlines", spark, tmp_path, registration_cube=rows)
    assert_same_rows(
        result_df.drop("omraade", "biltype", "brug"),
        [
            ("latest_month", 16, 1, 15, 6.2, 93.8),
            ("this_year", 20, 1, 15, 5.0, 75.0),
            ("last_year", 0, 0, 0, None, None),
            ("base_year", 3, 0, 3, 0.0, 100.0),
        ],
    )


def test_charger_capacity_mix(spark, tmp_path):
    rows = [
        outlets(2019, 1, "9"),
        outlets(2020, 1, " 30 "),
        outlets(2020, 1, "10", RAPID),
    ]
    rows += [outlets(2020, 12, "many"), outlets(2021, 1, "18"), outlets(2021, 1, "18")]
    rows += [outlets(2021, month, "45", export="supplement") for month in (1, 2)]
    assert_same_rows(
        run("charger_capacity_mix", spark, tmp_path, charger_outlets=rows).drop(
            "omraade"
        ),
        [
            (date(2020, 1, 1), "Normallader", 30, 75.0, None, None, None, None, None),
            (date(2020, 1, 1), "Lynlader", 10, 25.0, None, None, None, None, None),
            (date(2020, 12, 1), "Normallader", 0, None, None, None, None, None, None),
            (date(2021, 1, 1), "Normallader", 36, 100.0, 36, 6, None, 20.0, 75.0),
            (date(2021, 2, 1), "Normallader", 45, 100.0, 9, None, 25.0, None, None),
        ],
    )


def test_cars_per_outlet(spark, tmp_path):
    stock_rows = [
        cube_row("2024M01", 1),
        cube_row("2024M01", 1),
        cube_row("2024M01", 99, PETROL),
    ]
    stock_rows += [
        cube_row("2024M02", 3),
        cube_row("2024M03", 5),
        cube_row("2024M04", 7),
    ]
    outlet_rows = [
        *[outlets(2024, 1, "4")] * 2,
        outlets(2024, 2, "8"),
        outlets(2024, 3, ""),
    ]
    assert_same_rows(
        run(
            "cars_per_outlet",
            spark,
            tmp_path,
            stock_cube=stock_rows,
            charger_outlets=outlet_rows,
        ),
        [
            (1, date(2024, 1, 1), 1, 8, 0.12),
            (1, date(2024, 2, 1), 3, 8, 0.38),
            (1, date(2024, 3, 1), 5, 0, None),
        ],
    )


def test_monthly_net_additions(spark, tmp_path):
    counts = {"2023M11": 0, "2023M12": 10, "2024M01": 15, "2024M02": 20, "2025M01": 18}
    stock_rows = [cube_row(*item) for item in counts.items()] * 2
    result_df = run("monthly_net_additions", spark, tmp_path, stock_cube=stock_rows)
    assert_same_rows(
        result_df.filter("fuel = 'El'").drop("distrikt", "biltype", "fuel"),
        [
            (date(2023, 11, 1), 0, None, None, None, None, None, None),
            (date(2023, 12, 1), 10, 10, None, None, None, None, 10),
            (date(2024, 1, 1), 15, 5, None, 50.0, None, None, 5),
            (date(2024, 2, 1), 20, 5, None, 100 / 3, None, 7, 5),
            (date(2025, 1, 1), 18, None, 3, None, 20.0, None, -2),
        ],
    )


def test_cube_total_check(spark, tmp_path):
    def make_usage_row(usage: str, count: int) -> tuple:
        return 1, "001", CARS, usage, ELECTRIC, "2024M01", count, datetime(2025, 1, 1)

    stock_rows = [
        cube_row("2024M01", 10, TOTAL),
        cube_row("2024M01", 4),
        cube_row("2024M01", 5, PETROL),
    ]
    stock_rows += [
        make_usage_row("1100", 3),
        make_usage_row("1200", 3),
        cube_row("2024M03", 7, TOTAL),
    ]
    stock_rows += [
        cube_row("2024M02", 2, TOTAL),
        cube_row("2024M02", 2),
        cube_row("2024M02", 2),
    ]
    assert_same_rows(
        run("cube_total_check", spark, tmp_path, stock_cube=stock_rows),
        [
            (1, CARS, "2024M01", "fuel", "1000", 10, 9, 2, 1),
            (1, CARS, "2024M01", "usage", ELECTRIC, 4, 6, 2, -2),
        ],
    )


def test_truck_total_check(spark, tmp_path):
    rows = {
        10: ["Drivkraft", "Tank", "Total"],
        11: ["El", "1", "2"],
        12: ["Diesel", "-", "5"],
    }
    rows_with_total = rows | {13: ["Total for rapport", "4", "7"]}
    cells = sheet("Lastbil", "Bestand lette 31-12-2024.xlsx", rows_with_total)
    cells += sheet("Lastbil", "Bestand tunge 31-12-2024.xlsx", rows)
    as_of = date(2024, 12, 31)
    assert_same_rows(
        run("truck_total_check", spark, tmp_path, sheet_cells=cells),
        [
            (1, "stock", "lette", as_of, as_of, "TANK", 4, 1, 3),
            (1, "stock", "tunge", as_of, as_of, "TANK", None, 1, None),
            (1, "stock", "tunge", as_of, as_of, "TOTAL", None, 7, None),
        ],
    )


def test_stock_flow_balance(spark, tmp_path):
    stock_rows = [
        cube_row(f"2024M0{month}", n)
        for month, n in [(1, 10), (2, 14), (3, 15), (5, 20)]
    ]
    stock_rows += [cube_row("2024M01", 9, PETROL), cube_row("2024M02", 7, PETROL)]
    registration_rows = [cube_row("2024M02", 3), cube_row("2024M05", 1)]
    assert_same_rows(
        run(
            "stock_flow_balance",
            spark,
            tmp_path,
            stock_cube=stock_rows,
            registration_cube=registration_rows,
        ),
        [
            (1, CARS, ELECTRIC, date(2024, 2, 1), 4, 3, -1),
            (1, CARS, PETROL, date(2024, 2, 1), -2, 0, 2),
        ],
    )


def test_municipality_scorecard(spark, tmp_path):
    def make_rows(area_id: int, electric_count: int, petrol_count: int) -> list[tuple]:
        rows = [
            cube_row("2025M02", electric_count),
            cube_row("2025M02", petrol_count, PETROL),
        ]
        return [(area_id, f"00{area_id}", *row[2:]) for row in rows]

    tables = {
        "stock_cube": [
            *make_rows(1, 1, 3),
            *make_rows(2, 2, 6),
            *make_rows(3, 0, 5),
            *make_rows(4, 0, 0),
        ],
        "registration_cube": [*make_rows(1, 2, 1), cube_row("2024M12", 50)],
        "charger_outlets": [outlets(2025, 1, "5"), outlets(2025, 2, "6")],
    }
    assert_same_rows(
        run("municipality_scorecard", spark, tmp_path, **tables),
        [
            ("001", 25.0, 66.7, 1, 6),
            ("002", 25.0, None, 1, None),
            ("003", 0.0, None, 3, None),
        ],
    )


def test_year_end_outlook(spark, tmp_path):
    # Historical net additions: 2 and 3 in November (mean rounds to 2), 4 in December (one year only).
    counts = {"2023M10": 10, "2023M11": 12, "2024M10": 20, "2024M11": 23, "2024M12": 27}
    stock_rows = [cube_row(*item) for item in counts.items()]
    stock_rows += [cube_row("2025M10", 40, distrikt=district) for district in (1, 2, 3)]
    forecasts = [projection_row("kf25", 2025, 23.0)] * 2 + [
        projection_row("kf25", 2025, 40.5, district=2)
    ]
    assert_same_rows(
        run(
            "year_end_outlook",
            spark,
            tmp_path,
            stock_cube=stock_rows,
            projections=forecasts,
        ),
        [(1, 40, 46, 46.0, True), (2, 40, 40, 40.5, False), (3, 40, 40, None, None)],
    )


def test_emission_reduction(spark, tmp_path):
    def make_emission_row(
        sector: str, year: int, tonnes: float, source: str = "Total"
    ) -> tuple:
        return 1, "udledninger_kf25.csv", sector, source, None, None, year, tonnes

    rows = [make_emission_row("Vej", 2024, 40.0)] * 2 + [
        make_emission_row("Vej", 2030, 60.0)
    ]
    rows += [
        make_emission_row("Sø", 2030, 20.0),
        make_emission_row("Vej", 2020, 9.0, "Busser"),
    ]
    assert_same_rows(
        run("emission_reduction", spark, tmp_path, projections=rows),
        [
            (1, "Vej", 2024, 80.0, 100.0, 0.0),
            (1, "Vej", 2030, 60.0, 75.0, 25.0),
            (1, "Sø", 2030, 20.0, 25.0, None),
        ],
    )


def test_projection_edition_review(spark, tmp_path):
    rows = [projection_row("kf24", 2024, 4.0)] * 2 + [
        projection_row("kf25", 2024, 12.0, " El ")
    ]
    rows += [
        projection_row("kf25", 2024, 6.0, "Plug-in  Hybrid"),
        projection_row("kf25", 2024, 9.0, "Total"),
    ]
    rows += [projection_row("kf24", 2030, 0.0), projection_row("kf25", 2030, 30.0)]
    stock_rows = [cube_row("2024M12", 10)] * 2 + [cube_row("2024M11", 9)]
    stock_rows += [cube_row("2024M12", 1, "20241"), cube_row("2024M12", 2, "20242")]
    result_df = run(
        "projection_edition_review",
        spark,
        tmp_path,
        stock_cube=stock_rows,
        projections=rows,
    )
    assert_same_rows(
        result_df.drop("distrikt", "type_navn"),
        [
            ("El", 2024, 8.0, 12.0, 10, 1.5, 0.8, 1.2),
            ("Plug-in Hybrid", 2024, None, 6.0, 3, None, None, 2.0),
            ("El", 2030, 0.0, 30.0, None, None, None, None),
        ],
    )
