"""Combine DataFrames: tagged unions, splicing of overlapping sources and lookup joins."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import ratio
from fleetgauge.operators.pick import latest


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_source(sources: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union as in :func:`union_by_name`, recording each source's name in ``source_col``."""
    return union_by_name(
        *(df.withColumn(source_col, F.lit(name)) for name, df in sources.items())
    )


def splice_after_primary(
    df: DataFrame, is_primary: Column, period_col: str
) -> DataFrame:
    """Keep the primary source, plus other rows after its last period (all rows if it is empty)."""
    primary_end = latest(df.filter(is_primary), period_col)
    return df.filter(
        is_primary | F.coalesce(F.col(period_col) > primary_end, F.lit(True))
    )


def splice_at_cutover(
    df: DataFrame, is_new: Column, date_col: str, cutover: date
) -> DataFrame:
    """Keep old rows before the cutover and new rows from then on, labelled in ``method``."""
    is_in_effect = is_new == (F.col(date_col) >= cutover)
    return df.filter(is_in_effect).withColumn(
        "method", F.when(is_new, "new").otherwise("old")
    )


def decode_labels(
    df: DataFrame, codebook: DataFrame, label_cols: Mapping[str, str]
) -> DataFrame:
    """Look up a label column for each coded dimension; unmatched codes get null.

    ``label_cols`` maps a dimension to the name of its label column. No broadcast hint is used:
    Spark broadcasts the codebook automatically while it is below the session's size threshold.
    """
    for dimension, label_col in label_cols.items():
        lookup = codebook.filter(F.col("dimension") == dimension).select(
            "code", "label"
        )
        df = df.join(lookup.toDF(dimension, label_col), dimension, "left")
    return df


def ratio_join(
    numerators: DataFrame,
    denominators: DataFrame,
    join_keys: Sequence[str],
    output_col: str,
    digits: int,
    how: str = "inner",
) -> DataFrame:
    """Join two series, each with one non-key column, and add their ratio as ``output_col``."""
    (numerator,), (denominator,) = (
        numerators.drop(*join_keys).columns,
        denominators.drop(*join_keys).columns,
    )
    joined = numerators.join(denominators, list(join_keys), how)
    return joined.withColumn(output_col, ratio(numerator, denominator, digits))
