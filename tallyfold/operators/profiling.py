"""Column profiling. Each profile takes a single pass, regardless of the number of columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    stddev_samp,
    struct,
)
from pyspark.sql.types import StructType

from tallyfold.functions.numbers import ratio
from tallyfold.sources.tables import create_summary_df


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return one row per column with its position, data type and nullability."""
    rows = [
        (f.name, i, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(schema, 1)
    ]
    output_schema = (
        "column_name string, column_no int, data_type string, is_nullable boolean"
    )
    return create_summary_df(spark, rows, output_schema)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null, non-null and NaN counts."""

    def profile_column(position: int, name: str, data_type: str) -> Column:
        is_nan = isnan(name) if data_type in ("float", "double") else lit(False)
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("total_rows"),
            (count("*") - count(name)).alias("null_rows"),
            count(name).alias("filled_rows"),
            count_if(is_nan).alias("nan_rows"),
        )

    profiles = [
        profile_column(position, *column)
        for position, column in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(profiles).alias("profiles")).select(inline("profiles"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's values, cast to string and including nulls.

    Returns ``column_name``, ``category`` and ``frequency``.
    """
    return (
        df.select([col(column).cast("string") for column in columns])
        .unpivot([], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(count("*").alias("frequency"))
    )


def sample_sd(value: Column) -> Column:
    """Return the sample standard deviation, exactly 0 for a constant despite rounding error."""
    return stddev_samp(value) * (F.min(value) != F.max(value)).cast("double")


def compute_feature_drift(
    train_df: DataFrame, new_df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Compute each feature's mean shift from training to new data, in training standard deviations."""

    def summarize_features(
        df: DataFrame, **statistics: Callable[[Column], Column]
    ) -> DataFrame:
        feature_stats = [
            struct(
                lit(feature).alias("feature"),
                *(
                    statistic(value).alias(name)
                    for name, statistic in statistics.items()
                ),
            )
            for feature, value in features.items()
        ]
        return df.agg(array(feature_stats).alias("features")).select(inline("features"))

    shift = ratio(col("new_mean") - col("train_mean"), col("train_sd"))
    return (
        summarize_features(train_df, train_mean=avg, train_sd=sample_sd)
        .join(summarize_features(new_df, new_mean=avg), "feature")
        .withColumn("shift", shift)
    )
