"""Synthetic input tables small enough to calculate every expected result by hand.

The data ends in February 2025. District 2 and sender 2 lag behind, some months and years are
missing, and several shares fall exactly on a rounding midpoint.
"""

from datetime import datetime

from tests.support.tables import DIESEL, ELECTRIC, PETROL, VANS, cube_row, sheet


def _car_rows(
    fuel_code: str, counts: dict[str, int | None], distrikt: int = 1
) -> list[tuple]:
    return [
        cube_row(month_code, count, fuel_code, distrikt)
        for month_code, count in counts.items()
    ]


def _van_rows(month_code: str, counts: list[tuple[str, str, int]]) -> list[tuple]:
    return [
        (1, "001", VANS, usage, fuel, month_code, n, datetime(2025, 1, 1))
        for usage, fuel, n in counts
    ]


def _import_cells(date_range: str, sender: int = 1, **counts: int) -> list[tuple]:
    rows = [
        ["Nr.", "Drivkraft", "Antal"],
        *(["1", fuel, str(n)] for fuel, n in counts.items()),
    ]
    return sheet(
        "Personbil",
        f"Import, {date_range}.xlsx",
        dict(enumerate(rows, start=3)),
        sender,
    )


def _truck_cells(
    file_stem: str, sender: int = 1, **tanks_and_totals: tuple[int, int]
) -> list[tuple]:
    rows = [["Nr.", "Drivkraft", "Tank", "Total"]]
    rows += [
        ["1", fuel, *map(str, counts)] for fuel, counts in tanks_and_totals.items()
    ]
    return sheet(
        "Lastbil", f"{file_stem}.xlsx", dict(enumerate(rows, start=10)), sender
    )


def _bus_stock_cells(snapshot_date: str, sender: int, **counts: int) -> list[tuple]:
    rows = [["Nr.", "Drivkraft", "Anvendelse", "Bestand"]]
    rows += [["1", fuel, "Rutekørsel", str(n)] for fuel, n in counts.items()]
    rows += [["Total"]]
    return sheet(
        "Bus", f"Bestand {snapshot_date}.xlsx", dict(enumerate(rows, start=10)), sender
    )


def _bus_registration_cells() -> list[tuple]:
    rows = {
        11: [
            None,
            None,
            "Drivkraft",
            "Anvendelse",
            "1. kvartal 2025",
            "2. kvartal 2025",
        ],
        12: [None, None, "El", "Rutekørsel", "1", "3"],
        13: [None, None, "Diesel", "Rutekørsel", "4", "0"],
    }
    return sheet("Bus", "Nyregistreringer, 01-01-2025 - 30-06-2025.xlsx", rows)


def _punctuality_cells(year: int, month: int, *values: str | None) -> list[tuple]:
    rows = [["Tabel 1"], ["Fjern- og regionaltog"], ["Pct.", "jan", "feb"]]
    rows = dict(enumerate([*rows, ["Kundepunktlighed", *values]], start=1))
    return sheet(
        f"Tog/{year}", f"Data {month:02} {year}.xlsx", rows, name="Kundepunktlighed"
    )


def _outlet_row(year: int, month: int, power_band: str, count: int) -> tuple:
    return 1, "main", datetime(year, month, 15), None, "001", 1, power_band, str(count)


def _projection_row(
    vehicle_type: str, year: int, vehicles: float, distrikt: int = 1
) -> tuple:
    return distrikt, "bestand_kf25.csv", None, vehicle_type, None, "El", year, vehicles


def build_example_tables() -> dict[str, list[tuple]]:
    normal_band, rapid_band = "A 0-22kW", "E 150- kW"
    return {
        "stock_cube": [
            *_car_rows(
                ELECTRIC, {"2023M12": 10, "2024M01": 12, "2024M02": 15, "2025M13": 99}
            ),
            *_car_rows(ELECTRIC, {"2024M12": 20, "2025M01": 21, "2025M02": 29}) * 2,
            *_car_rows(ELECTRIC, {"2024M12": 4, "2025M01": 5}, distrikt=2),
            *_car_rows(PETROL, {"2024M12": 56, "2025M01": None, "2025M02": 87}),
            *_van_rows(
                "2025M02",
                [("1000", ELECTRIC, 3), ("1000", DIESEL, 13), ("1100", DIESEL, 5)],
            ),
            *_van_rows("2025M02", [("1200", ELECTRIC, 3), ("1200", DIESEL, 8)]),
        ],
        "registration_cube": [
            *_car_rows(ELECTRIC, {"2024M06": 1, "2025M02": 3}),
            *_car_rows(ELECTRIC, {"2025M01": 2}, distrikt=2),
            *_car_rows(PETROL, {"2024M06": 15, "2025M02": 3}),
            *_van_rows(
                "2025M01",
                [("1000", ELECTRIC, 2), ("1000", DIESEL, 6), ("1100", DIESEL, 2)],
            ),
            *_van_rows("2025M01", [("1200", ELECTRIC, 2), ("1200", DIESEL, 4)]),
        ],
        "sheet_cells": [
            *_import_cells("01-01-2023 - 31-12-2023", El=4),
            *_import_cells("01-01-2024 - 31-12-2024", El=5, Benzin=1),
            *_import_cells("01-02-2025 - 28-02-2025", El=2),
            *_import_cells("01-01-2025 - 31-01-2025", sender=2, Benzin=2),
            *_truck_cells("Bestand 31-12-2020", Diesel=(1, 9), El=(0, 1)),
            *_truck_cells("Bestand lette 31-12-2024", Diesel=(1, 6), El=(1, 2)),
            *_truck_cells("Bestand tunge 31-12-2024", Diesel=(0, 8)),
            *_truck_cells("Bestand lette 31-12-2024", sender=2, El=(0, 4)),
            *_truck_cells("Bestand lette 28-02-2025", Diesel=(1, 5), El=(1, 3)),
            *_truck_cells("Bestand tunge 28-02-2025", Diesel=(2, 7), El=(0, 1)),
            *_truck_cells(
                "Nyregistreringer lette, 01-01-2024 - 31-12-2024",
                Diesel=(0, 15),
                El=(0, 1),
            ),
            *_truck_cells(
                "Nyregistreringer lette, 01-01-2025 - 31-01-2025", sender=2, El=(0, 2)
            ),
            *_truck_cells(
                "Nyregistreringer tunge, 01-02-2025 - 28-02-2025",
                Diesel=(1, 1),
                El=(1, 1),
            ),
            *_bus_stock_cells("31-12-2020", 1, Diesel=10),
            *_bus_stock_cells("30-06-2025", 1, Diesel=15, El=1),
            *_bus_stock_cells("31-12-2024", 2, Diesel=3),
            *_bus_stock_cells("31-03-2025", 2, Diesel=2, El=2),
            *_bus_stock_cells("31-12-2024", 3, El=5),
            *_bus_registration_cells(),
            *_punctuality_cells(2022, 12, "73.45", "71.55"),
            *_punctuality_cells(2023, 1, "1"),
            *_punctuality_cells(2023, 2, None, "80"),
        ],
        "charger_outlets": [
            _outlet_row(2024, 2, normal_band, 8),
            _outlet_row(2024, 12, normal_band, 10),
            _outlet_row(2025, 1, normal_band, 11),
            _outlet_row(2025, 1, rapid_band, 2),
            *[_outlet_row(2025, 2, normal_band, 8)] * 2,
            _outlet_row(2025, 2, rapid_band, 4),
        ],
        "projections": [
            _projection_row("Personbiler", 2025, 30),
            _projection_row("Personbiler", 2025, 10, distrikt=2),
            _projection_row("Personbiler", 2026, 50.5),
            _projection_row("Lastbiler", 2025, 12),
        ],
    }
