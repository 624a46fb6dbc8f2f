"""Tests for reusable operators against hand-computed expected values."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.periods import parse_month_code
from fleetgauge.operators import (
    aggregates,
    combine,
    pick,
    series,
    shares,
    targets,
    yearfold,
)
from fleetgauge.operators.numbering import with_row_number
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def month(year: int, month_number: int) -> date:
    return date(year, month_number, 1)


def stock(spark):
    """Build a monthly stock series with a long gap after the first month."""
    levels = {(2022, 11): 90, (2023, 12): 100, (2024, 1): 104, (2024, 2): 110}
    return make_df(
        spark,
        "period date, v bigint",
        [(month(*year_month), v) for year_month, v in levels.items()],
    )


def collect_by_period(df, expr) -> list:
    return [
        row.value for row in df.withColumn("value", expr).orderBy("period").collect()
    ]


def test_latest_month_has_own_bucket_and_counts_toward_annual_total(spark):
    counts = {
        month(2023, 12): (10, 30),
        month(2024, 1): (20, 20),
        month(2024, 2): (45, 15),
    }
    rows = [
        (period, *fuel_count)
        for period, pair in counts.items()
        for fuel_count in zip("ed", pair, strict=True)
    ]
    flow_df = make_df(spark, "period date, fuel string, n bigint", rows)
    buckets_df = shares.annual_with_latest(
        flow_df, ["fuel"], ["n"], pick.latest(flow_df, "period")
    )
    mix_df = buckets_df.withColumn(
        "share", shares.share_of_total("n", ["kind", "period"], digits=1)
    )
    expected = [
        ("e", "year", month(2023, 1), 10, 25.0),
        ("e", "year", month(2024, 1), 65, 65.0),
        ("e", "latest", month(2024, 2), 45, 75.0),
    ]
    assert_same_rows(mix_df.filter("fuel = 'e'"), expected)


def test_shares_round_half_to_even_and_are_null_for_zero_total(spark):
    counts_df = make_df(spark, "k int, n bigint", [(1, 1), (1, 15), (2, 0), (2, 0)])
    result_df = counts_df.select("n", shares.share_of_total("n", ["k"], digits=1))
    assert_same_rows(result_df, [(1, 6.2), (15, 93.8), (0, None), (0, None)])


def test_period_changes_use_calendar_offsets_not_row_offsets(spark):
    monthly_series = series.MonthlySeries([])
    assert collect_by_period(stock(spark), monthly_series.period_diff("v")) == [
        None,
        None,
        4,
        6,
    ]
    assert collect_by_period(stock(spark), monthly_series.period_diff("v", 13)) == [
        None,
        10,
        None,
        None,
    ]
    assert collect_by_period(stock(spark), monthly_series.pct_change("v", 2)) == [
        None,
        None,
        None,
        10.0,
    ]
    assert collect_by_period(stock(spark), monthly_series.previous_observed("v")) == [
        None,
        90,
        100,
        104,
    ]


def test_moving_average_requires_complete_window(spark):
    monthly_series = series.MonthlySeries([])
    assert collect_by_period(stock(spark), monthly_series.moving_average("v", 2)) == [
        None,
        None,
        102.0,
        107.0,
    ]
    assert collect_by_period(stock(spark), monthly_series.running_total("v")) == [
        90,
        190,
        294,
        404,
    ]


def test_ytd_change_requires_previous_december(spark):
    february_df = series.ytd_change(stock(spark), [], "v", F.lit(2))
    assert collect_rows(february_df) == [(month(2024, 2), 110, 10)]
    assert collect_rows(series.ytd_change(stock(spark), [], "v", F.lit(12))) == []
    rows = [(month(year, 12), year) for year in (2020, 2022, 2023)]
    year_end_df = make_df(spark, "period date, v bigint", rows)
    assert collect_rows(series.ytd_change(year_end_df, [], "v", F.lit(12))) == [
        (month(2023, 12), 2023, 1)
    ]


def test_seasonal_mean_uses_only_prior_years(spark):
    rows = [
        (month(year, 3), n)
        for year, n in {2021: 99, 2022: 2, 2023: 3, 2024: 50}.items()
    ]
    changes_df = make_df(spark, "period date, net_change bigint", rows)
    assert_same_rows(
        series.seasonal_series(changes_df, [], F.lit(2024), mean_years=2),
        [
            ("current", month(2024, 3), 50),
            ("previous", month(2023, 3), 3),
            ("mean", month(2023, 3), 2),
        ],
    )


def test_actual_vs_forecast(spark):
    rows = [(2024, 100.0), (2024, 50.0), (2025, 200.0), (2026, 1.0)]
    forecast_df = make_df(spark, "aar int, v double", rows)
    expected = [
        ("actual", month(2023, 12), 100.0, None),
        ("actual", month(2024, 2), 110.0, None),
        ("forecast", month(2024, 12), 150.0, 40.0),
        ("forecast", month(2025, 12), 200.0, 90.0),
    ]
    result_df = targets.actual_vs_forecast(
        stock(spark), forecast_df, [], "v", F.lit(month(2024, 2)), 1
    )
    assert_same_rows(result_df, expected)


def test_growth_curve(spark):
    periods_df = make_df(spark, "period date", [(month(2022, 1),), (month(2023, 1),)])
    curve = targets.GrowthCurve(base=2467, rate=0.1713, base_year=2022)
    assert collect_by_period(periods_df, curve.expected("period")) == [2467, 2928]


def test_met_or_null_target_is_not_a_breach(spark):
    rows = [(74.0, 75.0), (75.0, 75.0), (76.0, 75.0), (70.0, None)]
    rates_df = make_df(spark, "a double, t double", rows)
    assert collect_rows(targets.summarize_target_breaches(rates_df, [], "a", "t")) == [
        (4, 73.75, 3, 1)
    ]


def test_aggregate_null_handling(spark):
    rows = [(1, 1), (1, None), (1, 2), (2, None), (3, 4), (3, 10)]
    df = make_df(spark, "k int, v bigint", rows)
    result_df = df.groupBy("k").agg(
        aggregates.known_sum("v"),
        aggregates.strict_sum("v"),
        aggregates.average_growth("v"),
    )
    assert_same_rows(
        result_df, [(1, 3, None, 0.5), (2, 0, None, None), (3, 14, 14, 3.0)]
    )


def test_histogram_bins_include_upper_edge(spark):
    def get_bin_counts(values: list[int], num_bins: int) -> list[int]:
        df = make_df(spark, "v bigint", [(value,) for value in values])
        histogram_df = aggregates.histogram(df, "v", num_bins, min(values), max(values))
        return [row.observations for row in histogram_df.orderBy("bin").collect()]

    assert get_bin_counts([0, 2, 3, 10], 5) == [2, 1, 0, 0, 1]
    assert get_bin_counts([7, 7], 3) == [2, 0, 0]
    assert get_bin_counts([-(2**62), 0, 1, 2**62], 2) == [2, 2]


def test_selects_extreme_and_latest_rows(spark):
    df = make_df(
        spark, "k int, p int, v int", [(1, 1, 5), (1, 3, 9), (1, 2, 9), (1, 7, 6)]
    )
    assert_same_rows(pick.filter_extreme_rows(df, ["k"], "v"), [(1, 2, 9), (1, 3, 9)])
    assert_same_rows(
        pick.filter_extreme_rows(df, ["k"], "v", largest=False), [(1, 1, 5)]
    )
    assert_same_rows(pick.dedupe_first(df, ["k"], [F.desc("v"), "p"]), [(1, 2, 9)])
    assert_same_rows(df.agg(pick.period_of_extreme("p", "v")), [(2,)])
    assert_same_rows(
        pick.trailing_periods(df, ["k"], "p", 2), [(1, 7, 6, 1), (1, 3, 9, 2)]
    )


def test_splice_uses_secondary_source_only_after_primary_ends(spark):
    rows = [(True, 1), (True, 3), (False, 2), (False, 3), (False, 4)]
    combined_df = make_df(spark, "main boolean, p int", rows)
    assert_same_rows(
        combine.splice_after_primary(combined_df, F.col("main"), "p"),
        [*rows[:2], (False, 4)],
    )
    assert_same_rows(
        combine.splice_after_primary(
            combined_df.filter("NOT main"), F.col("main"), "p"
        ),
        rows[2:],
    )


def test_splice_at_cutover_keeps_one_method_per_date(spark):
    rows = [
        (is_new, month(2024, month_number))
        for is_new in (False, True)
        for month_number in (1, 2)
    ]
    combined_df = make_df(spark, "new boolean, day date", rows)
    assert_same_rows(
        combine.splice_at_cutover(combined_df, F.col("new"), "day", month(2024, 2)),
        [(False, month(2024, 1), "old"), (True, month(2024, 2), "new")],
    )


def test_labels_are_looked_up_by_dimension_and_code(spark):
    codebook_df = make_df(
        spark, "codebook", [("driv", "1", "El"), ("brug", "2", "I alt")]
    )
    codes_df = make_df(spark, "driv string", [("1",), ("2",)])
    labelled_df = combine.decode_labels(codes_df, codebook_df, {"driv": "fuel"})
    assert_same_rows(labelled_df, [("1", "El"), ("2", None)])


def folded(spark):
    cells = [
        ("a", "2024M01", 1),
        ("a", "2024M01", 1),
        ("a", "2024M12", None),
        ("a", "2024M13", 9),
    ]
    cells += [("a", "2025M01", 2), ("b", "2024M01", 10), ("c", "?", 5)]
    df = make_df(spark, "k string, tid string, v bigint", cells)
    return yearfold.pack_years(df, ["k"], *parse_month_code("tid"), "v")


def test_pack_years_deduplicates_and_preserves_explicit_nulls(spark):
    january = month(2024, 1)
    december = month(2024, 12)
    next_january = month(2025, 1)
    assert_same_rows(
        yearfold.unpack_years(folded(spark), "v"),
        [
            ("a", 1, january),
            ("a", None, december),
            ("a", 2, next_january),
            ("b", 10, january),
        ],
    )
    assert_same_rows(
        yearfold.unpack_years(yearfold.sum_packed(folded(spark), []), "v"),
        [(11, january), (None, december), (2, next_january)],
    )


def test_packed_aggregation_matches_unpacked(spark):
    result_df = yearfold.aggregate_months(
        folded(spark), [], lambda v: {"n": F.count(v)}
    )
    assert_same_rows(
        result_df.filter("n > 0"), [(month(2024, 1), 2), (month(2025, 1), 1)]
    )


def test_dropped_months_are_excluded_from_sums(spark):
    remaining_df = yearfold.drop_months(
        folded(spark), F.when(F.col("k") == "a", 0b1).otherwise(0)
    )
    totals_df = yearfold.unpack_years(yearfold.sum_packed(remaining_df, []), "v")
    assert_same_rows(totals_df, [(10, month(2024, 1)), (None, month(2024, 12))])


def test_row_numbers_are_consecutive_across_partitions_of_skewed_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(0)
    rows = [
        (rng.choice([1, 2, 2, 3]), rng.choice([0, 0, *range(9)])) for _ in range(900)
    ]
    rows += [(2, 4)] * 600
    numbered_df = with_row_number(
        make_df(session, "k int, v int", rows).repartition(6), ["k"], ["v"], "n"
    )
    expected = [
        (*row, row_number)
        for key in (1, 2, 3)
        for row_number, row in enumerate(
            sorted(row for row in rows if row[0] == key), start=1
        )
    ]
    assert_same_rows(numbered_df, expected)
