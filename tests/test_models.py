"""Test fitted models and approximations against brute-force results or their defining properties."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import JOBS
from fleetgauge.operators import solvers
from fleetgauge.operators.clustering import KMeans
from fleetgauge.plans.chargers.sql import EXACT_SITE_COUNTS
from fleetgauge.plans.models import sql
from fleetgauge.plans.stock.sql import SORTED_ELECTRIC_SHARES
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.tables import cube_row, make_df, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_district(rows: list[tuple]) -> dict[int, list[tuple]]:
    grouped = defaultdict(list)
    for district, *values in rows:
        grouped[district].append(values)
    return grouped


def find_root(decreasing_fn, low: float, high: float) -> float:
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if decreasing_fn(mid) > 0 else (low, mid)
    return low


def logistic_by_bisection(x, successes, failures) -> tuple[float, float]:
    def compute_residuals(a: float, b: float):
        return successes - (successes + failures) / (1 + np.exp(-a - b * x))

    def fit_intercept(b: float) -> float:
        return find_root(lambda a: compute_residuals(a, b).sum(), -60, 60)

    slope = find_root(lambda b: compute_residuals(fit_intercept(b), b) @ x, -10, 10)
    return fit_intercept(slope), slope


def test_adoption_curves_match_maximum_likelihood_by_bisection(spark, input_dir):
    expected = []
    for district, points in group_by_district(
        fetch_sql_rows(input_dir, sql.ADOPTION_POINTS)
    ).items():
        x, now, electric, other = np.array(points, dtype=float).T
        if np.count_nonzero(electric * other) >= 2:
            a, b = logistic_by_bisection(x, electric, other)
            shares = (
                100 / (1 + math.exp(-a - b * (now[0] + horizon))) for horizon in (0, 1)
            )
            expected.append((district, len(points), math.exp(b), *shares))
    assert_same_rows(JOBS["adoption_curve_fit"](spark, input_dir), expected)


def test_logistic_fit_recovers_steep_slope_from_two_months():
    columns = [[3.0, 3 + 1 / 12]], [[1, 10**9]], [[10**9, 1]]
    ((_, slope),) = solvers.logistic_lines(*map(pd.Series, columns)).to_numpy()
    assert slope == pytest.approx(24 * math.log(1e9), rel=1e-9)


def test_seasonal_factors_reproduce_year_and_month_totals(spark, input_dir):
    result_df = JOBS["registration_seasonal_factors"](spark, input_dir)
    rows = collect_rows(result_df)
    assert_same_rows(
        [row[:3] for row in rows], fetch_sql_rows(input_dir, sql.SEASONAL_POINTS)
    )
    for points in group_by_district(rows).values():
        pdf = pd.DataFrame(points, columns=result_df.columns[1:])
        period = pd.to_datetime(pdf.period).dt
        pdf["fitted"] = pdf.factor * pdf.full_year / 12
        for group_key in (period.year, period.month):
            sums = pdf.groupby(group_key)[["fitted", "vehicles"]].sum()
            np.testing.assert_allclose(sums.fitted, sums.vehicles, rtol=1e-9)
        assert pdf.groupby(period.month).factor.max().mean() == pytest.approx(1)
        np.testing.assert_allclose(pdf.adjusted * pdf.factor, pdf.vehicles)


def test_seasonal_factors_are_recovered_when_only_low_volume_year_is_complete():
    factors = np.arange(1, 13) / 6.5
    months = [*range(12), *range(12, 18), *range(30, 36)]
    counts = [(1, 10**6, 10**7)[month // 12] * (month % 12 + 1) for month in months]
    (actual,) = solvers.seasonal_factors(pd.Series([months]), pd.Series([counts]))
    np.testing.assert_allclose(actual, factors, rtol=1e-6)


def within_cluster_sse(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == c].var(axis=0).sum() * (labels == c).sum() for c in set(labels)
    )


def test_cluster_sse_is_no_worse_than_electric_share_quartiles(
    spark, tmp_path, input_dir
):
    result_df = JOBS["district_fuel_clusters"](spark, input_dir, str(tmp_path))
    assert_matches_sql(result_df.drop("cluster"), input_dir, sql.DISTRICT_FUEL_MIXES)
    pdf = result_df.toPandas().sort_values(["electric", "distrikt"])
    points = pdf[["electric", "petrol", "diesel"]].to_numpy()
    clusters = pdf.cluster.to_numpy()
    assert set(clusters) <= {0, 1, 2, 3}
    assert within_cluster_sse(points, clusters) <= within_cluster_sse(
        points, 4 * np.arange(len(pdf)) // max(len(pdf), 1)
    )
    centroids = [
        (c, *points[clusters == c].mean(axis=0).tolist())
        for c in set(clusters.tolist())
    ]
    assert_same_rows(
        OutputFolder(spark, str(tmp_path)).read("centres").drop("districts"), centroids
    )


def test_kmeans_groups_identical_points_regardless_of_partitioning(spark):
    values = [0.0] * 9 + [10.0, 11.0, 50.0]
    points_df = make_df(spark, "id int, v double", list(enumerate(values)))
    kmeans = KMeans(["v"], clusters=3, tolerance=0)
    first, second = (
        sorted(collect_rows(kmeans.assign(points_df.repartition(n), "id")))
        for n in (1, 5)
    )
    assert first == second
    assert len({(value, cluster) for _, value, cluster in first}) == len(set(values))


def test_kmeans_raises_when_not_converged(spark):
    points_df = make_df(spark, "id int, v double", [(n, 2.0**n) for n in range(12)])
    with pytest.raises(ArithmeticError, match="did not converge"):
        KMeans(["v"], clusters=3, tolerance=0, max_steps=1).assign(points_df, "id")


def test_forecast_training_includes_oldest_years(spark, tmp_path):
    def fit_weights(name: str, factor: int) -> tuple:
        months = [(year, month) for year in range(2018, 2025) for month in range(1, 13)]
        rows = [
            cube_row(f"{y}M{m:02}", (m + y % 3) * factor ** (y == 2019))
            for y, m in months
        ]
        input_dir = write_tables(tmp_path / name, registration_cube=rows)
        JOBS["electric_registration_forecast"](spark, input_dir, f"{input_dir}/out")
        output = OutputFolder(spark, f"{input_dir}/out")
        assert output.read("inputs").count() == len(months) - 18
        return tuple(output.read("model").first())

    assert fit_weights("plain", 1) != pytest.approx(fit_weights("changed", 5))


def test_forecast_is_finite_and_non_negative_for_every_held_out_month(spark, input_dir):
    result_df = JOBS["electric_registration_forecast"](spark, input_dir)
    assert_matches_sql(
        result_df.drop("predicted"), input_dir, sql.HELD_OUT_REGISTRATIONS
    )
    assert all(0 <= row.predicted < math.inf for row in result_df.collect())


def test_forecast_beats_prior_year_baseline_without_data_leakage(
    spark, tmp_path, medium_dir
):
    output = OutputFolder(spark, str(tmp_path / "out"))
    forecast_df = JOBS["electric_registration_forecast"](spark, medium_dir, output.path)
    pdf = forecast_df.toPandas()
    errors = [
        float((pdf[column] - pdf.actual).abs().sum())
        for column in ("predicted", "baseline")
    ]
    assert errors[0] < 0.6 * errors[1]
    assert list(output.read("errors").first()) == pytest.approx(errors)
    assert sum(output.read("model").first()) == pytest.approx(1, abs=0.2)

    cube_df = read_table(spark, medium_dir, "registration_cube")
    is_held_out = F.col("tid") >= pdf.period.min().strftime("%YM%m")
    perturbed_df = cube_df.withColumn(
        "indhold", F.col("indhold") * F.when(is_held_out, 7).otherwise(1)
    )
    perturbed_df.repartition(3).write.parquet(
        str(tmp_path / "registration_cube.parquet")
    )
    rerun_df = JOBS["electric_registration_forecast"](spark, str(tmp_path))
    assert sorted(collect_rows(rerun_df.drop("actual"))) == sorted(
        collect_rows(forecast_df.drop("actual"))
    )


def test_forecast_requires_only_one_month_of_history(spark, tmp_path):
    rows = [
        cube_row("2024M06", 12),
        cube_row("2024M12", 3),
        cube_row("2024M07", 1, distrikt=2),
    ]
    input_dir = write_tables(tmp_path, registration_cube=rows)
    result_df = JOBS["electric_registration_forecast"](spark, input_dir)
    expected = [(1, date(2024, month, 1), True) for month in range(7, 13)]
    assert_same_rows(
        result_df.select("distrikt", "period", F.col("predicted") > 0), expected
    )


def test_quantile_rank_error_is_within_one_percent(spark, input_dir):
    exact = {
        row[:2]: row[2] for row in fetch_sql_rows(input_dir, SORTED_ELECTRIC_SHARES)
    }
    result_df = JOBS["electric_share_quantiles"](spark, input_dir)
    estimates = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert estimates.keys() == exact.keys()
    for key, (count, *quantiles) in estimates.items():
        shares = exact[key]
        assert count == len(shares) and quantiles == sorted(quantiles)
        for q, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.01) * count), 1)
            max_rank = math.ceil((q + 0.01) * count)
            assert shares[min_rank - 1] <= value <= shares[max_rank - 1]


def test_site_estimates_are_within_five_percent(spark, input_dir):
    exact = {row[:3]: row[3] for row in fetch_sql_rows(input_dir, EXACT_SITE_COUNTS)}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(JOBS["charger_site_estimates"](spark, input_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)
