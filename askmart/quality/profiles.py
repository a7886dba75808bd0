"""Numeric, completeness and drift profiling. All columns of a table share a single scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnan,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType, TimestampType

from askmart.functions.text import format_six_decimals
from askmart.operators.quantiles import quantile, quantile_histogram, adaptive_histogram
from askmart.operators.rows import unpivot_columns, union_all
from askmart.operators.running import sum_before, sum_over_key
from askmart.session import map_concurrently, create_small_dataframe
from askmart.sources.delivery import Delivery
from askmart.storage.workspace import materialize

# Row positions and fingerprints are load metadata, so they are not profiled.
EXCLUDED_COLUMNS = ("row_pos", "row_no", "line_pos", "hash_key")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Maps a copied (table, column) to the source (table, column) with identical values.
CopiedColumns = Mapping[tuple[str, str], tuple[str, str]]


def profiled_columns(df: DataFrame, kind: type[DataType] = DataType) -> list[str]:
    """Return the names of non-metadata columns whose data type is an instance of ``kind``."""
    fields = [field for field in df.schema if isinstance(field.dataType, kind)]
    return [field.name for field in fields if field.name not in EXCLUDED_COLUMNS]


def numeric_profile(
    tables: Mapping[str, DataFrame], copies: CopiedColumns | None = None
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column.

    Columns listed in ``copies`` are not scanned and reuse the statistics of their source column.
    """
    column_index = _ColumnIndex(tables, NumericType, copies)
    values = column_index.stack(lambda name, _: col(name).cast("double"))
    # Clamp the mean to the bin's min and max so that it is exact when all values are equal.
    bin_mean = least(greatest(avg("value"), F.min("value")), F.max("value"))
    histogram = quantile_histogram(
        values.where(~isnan("value")),
        "column_no",
        QUARTILES.values(),
        bin_mean.alias("centre"),
        var_pop("value").alias("variance"),
        total=sum_over_key(col("centre") * col("n")),
    )
    # The corrected two-pass algorithm is numerically stable for large values with low variance.
    n = col("n")
    initial_mean = col("total") / col("n_total")
    deviation = col("centre") - initial_mean
    residual = F.sum(n * deviation)
    sum_of_squares = F.sum(
        n * (deviation**2 + col("variance"))
    ) - residual**2 / F.sum(n)
    profile = histogram.groupBy("column_no").agg(
        F.sum(n).alias("n_values"),
        (F.max(initial_mean) + residual / F.sum(n)).alias("mean"),
        sqrt(try_divide(greatest(sum_of_squares, lit(0.0)), F.sum(n) - 1)).alias("std"),
        F.min("value").alias("min_value"),
        *[quantile(p).alias(name) for name, p in QUARTILES.items()],
        F.max("highest").alias("max_value"),
    )
    return column_index.named(profile, counts=["n_values"])


def delivery_profile(*deliveries: Delivery) -> DataFrame:
    """Profile the numeric columns of the raw source files, by ``dataset`` and header name."""

    def materialize_numeric_columns(delivery: Delivery) -> DataFrame:
        fields = delivery.dataset.fields
        df = delivery.rows.select(
            [col(field.column).alias(field.header) for field in fields]
        )
        return materialize(df.select(profiled_columns(df, NumericType)))

    dataset_names = [delivery.dataset.name for delivery in deliveries]
    profile = numeric_profile(
        dict(
            zip(
                dataset_names, map_concurrently(materialize_numeric_columns, deliveries)
            )
        )
    )
    return profile.withColumnRenamed("table_name", "dataset")


def format_profile(profile: DataFrame) -> DataFrame:
    """Format a numeric profile for display, with an integer count and six-decimal statistics."""
    statistics = ["mean", "std", "min_value", *QUARTILES, "max_value"]
    return profile.select(
        *profile.columns[:2],
        col("n_values").cast("string").alias("count_text"),
        *[
            format_six_decimals(name).alias(f"{name.removesuffix('_value')}_text")
            for name in statistics
        ],
    )


def approximate_profile(
    tables: Mapping[str, DataFrame], sketch_size: int = 8192
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, per integer column.

    Only fixed-size KLL sketches are shuffled. Each estimate is a value from the column; at the
    default sketch size, the rank error is at most about 0.04% of the row count.
    """
    column_index = _ColumnIndex(tables, IntegralType)
    values = column_index.stack(lambda name, _: col(name).cast("bigint")).where(
        isnotnull("value")
    )
    sketch = kll_sketch_agg_bigint("value", sketch_size)
    profile = values.groupBy("column_no").agg(
        count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        *[
            kll_sketch_get_quantile_bigint(sketch, lit(p)).alias(name)
            for name, p in QUARTILES.items()
        ],
        F.max("value").alias("max_value"),
    )
    return column_index.named(profile, counts=["n_values"])


def completeness_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, distinct and singleton counts and the highest value frequency per column."""
    column_index = _ColumnIndex(tables, DataType)
    histogram = column_index.stack(_cast_for_unpivot).select("column_no", "value.*")
    histogram = histogram.groupBy(*histogram.columns).count()
    is_not_null = isnotnull("number") | isnotnull("text")
    profile = histogram.groupBy("column_no").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(~is_not_null, col("count"))).alias("n_null"),
        count_if(is_not_null).alias("n_distinct"),
        count_if(is_not_null & (col("count") == 1)).alias("n_once"),
        F.max(when(is_not_null, col("count"))).alias("top_count"),
    )
    return column_index.named(profile, counts=profile.columns[1:])


def distribution_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute counts, means and the exact Kolmogorov-Smirnov distance per integer column.

    A histogram bin is refined to individual values only if the distance between the two CDFs
    within it could exceed the largest distance observed at any bin boundary.
    """
    column_names = profiled_columns(after, IntegralType)
    values = unpivot_columns(
        {name: col(name).cast("bigint") for name in column_names},
        "column_name",
        "value",
    )
    sides = {"before": before, "after": after}
    aggregates = []
    running_aggregates = {}
    cdf_start = {}
    cdf_end = {}
    for side in sides:
        side_value = when(col("side") == side, col("value").cast("double"))
        aggregates += [
            count(side_value).alias(f"n_{side}"),
            count_if((col("side") == side) & side_value.isNull()).alias(
                f"nulls_{side}"
            ),
            F.sum(side_value).alias(f"sum_{side}"),
        ]
        below_col = f"below_{side}"
        total_col = f"total_{side}"
        running_aggregates |= {
            below_col: sum_before(f"n_{side}"),
            total_col: sum_over_key(f"n_{side}"),
        }
        cdf_start[side] = try_divide(below_col, total_col)
        cdf_end[side] = try_divide(col(below_col) + col(f"n_{side}"), total_col)
    ks_distance = F.max(F.abs(cdf_end["before"] - cdf_end["after"]))
    upper_bound = greatest(
        cdf_end["before"] - cdf_start["after"], cdf_end["after"] - cdf_start["before"]
    )
    histogram = adaptive_histogram(
        union_all(
            df.select(values, lit(side).alias("side")) for side, df in sides.items()
        ),
        "column_name",
        aggregates,
        running_aggregates,
        needs_detail=upper_bound > ks_distance.over(Window.partitionBy("column_name")),
    )
    count_columns = [f"{prefix}_{side}" for prefix in ("n", "nulls") for side in sides]
    drift = histogram.groupBy("column_name").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        *[
            try_divide(F.sum(f"sum_{s}"), F.sum(f"n_{s}")).alias(f"mean_{s}")
            for s in sides
        ],
        ks_distance.alias("distance"),
    )
    columns_df = create_small_dataframe(
        after.sparkSession, zip(column_names), "column_name string"
    )
    return columns_df.join(drift, "column_name", "left").fillna(0, count_columns)


class _ColumnIndex:
    """Map the profiled columns of several tables to integer ids to reduce shuffle size."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        kind: type[DataType],
        copies: CopiedColumns | None = None,
    ):
        self._tables, self._copies = tables, copies or {}
        column_refs = [
            (table, c)
            for table, df in tables.items()
            for c in profiled_columns(df, kind)
        ]
        self._columns = [
            (column_refs.index(self._copies.get(ref, ref)), *ref) for ref in column_refs
        ]

    def stack(self, convert: Callable[[str, DataType], Column]) -> DataFrame:
        """Unpivot to ``(column_no, value)`` rows, using ``convert(name, type)`` as the value."""
        unpivoted_dfs = []
        for table, df in self._tables.items():
            value_exprs = {
                column_no: convert(name, df.schema[name].dataType)
                for column_no, column_table, name in self._columns
                if column_table == table and (table, name) not in self._copies
            }
            if value_exprs:
                unpivoted_dfs.append(
                    df.select(unpivot_columns(value_exprs, "column_no", "value"))
                )
        if not unpivoted_dfs:
            return create_small_dataframe(
                SparkSession.active(), [], "column_no int, value bigint"
            )
        return union_all(unpivoted_dfs)

    def named(self, profile: DataFrame, counts: list[str]) -> DataFrame:
        """Replace ``column_no`` with table and column names, filling missing ``counts`` with 0."""
        schema = "column_no int, table_name string, column_name string"
        columns_df = create_small_dataframe(profile.sparkSession, self._columns, schema)
        return (
            columns_df.join(profile, "column_no", "left")
            .drop("column_no")
            .fillna(0, counts)
        )


def _cast_for_unpivot(name: str, data_type: DataType) -> Column:
    """Convert a column to a ``(number, text)`` struct so that mixed types unpivot losslessly."""
    number, text = lit(None), lit(None)
    if isinstance(data_type, TimestampType):
        number = unix_micros(name)
    elif isinstance(data_type, IntegralType):
        number = col(name)
    else:
        text = col(name)
    return struct(
        number.cast("bigint").alias("number"), text.cast("string").alias("text")
    )
