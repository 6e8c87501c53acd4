"""Queries that profile passenger data before training or scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull

from tallyfold.domain.passengers import (
    LABEL,
    NUMERICS,
    PASSENGER_ID,
    PORTS,
    SEXES,
    TICKET_CLASSES,
    has_label,
    find_scoring_problems,
    extract_title,
)
from tallyfold.functions.numbers import finite_or_null
from tallyfold.operators.profiling import (
    compute_feature_drift,
    profile_nulls,
    value_counts,
)
from tallyfold.operators.sketches import estimate_quantiles
from tallyfold.sources.tables import read_table

PREVIEW_ROWS = 10
PERCENTILES = (5, 25, 50, 75, 95)
EXPECTED_CATEGORIES = {"sex": SEXES, "pclass": TICKET_CLASSES, "embarked": PORTS}


def passenger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten passengers, ordered by ID for a deterministic preview."""
    return (
        read_table(spark, data_dir, "passengers")
        .orderBy(PASSENGER_ID)
        .limit(PREVIEW_ROWS)
    )


def passengers_missing_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers whose port of embarkation is null."""
    passengers = read_table(spark, data_dir, "passengers")
    return passengers.filter(isnull("embarked")).select(PASSENGER_ID, "full_name")


def passenger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger column's position, type and missing value count."""
    return profile_nulls(read_table(spark, data_dir, "passengers"))


def passenger_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers for each value of sex, ticket class and port."""
    counts = value_counts(
        read_table(spark, data_dir, "passengers"), list(EXPECTED_CATEGORIES)
    )
    return counts.withColumnRenamed("frequency", "passenger_count")


def survival_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by sex, ticket class and port as a model baseline."""
    return (
        read_table(spark, data_dir, "passengers")
        .filter(has_label())
        .groupBy(*EXPECTED_CATEGORIES)
        .agg(
            count("*").alias("passenger_count"),
            F.sum(LABEL).alias("survivor_count"),
            avg(LABEL).alias("survival_rate"),
            avg(finite_or_null(col("age"))).alias("mean_age"),
            avg(finite_or_null(col("fare"))).alias("mean_fare"),
        )
    )


def survival_rate_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rate and mean age by title, to assess it as a feature and for age imputation."""
    return (
        read_table(spark, data_dir, "passengers")
        .filter(has_label())
        .groupBy(extract_title(col("full_name")).alias("title"))
        .agg(
            count("*").alias("passenger_count"),
            avg(LABEL).alias("survival_rate"),
            avg(finite_or_null(col("age"))).alias("mean_age"),
        )
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age and fare percentiles per ticket class to assess skew before scaling."""
    passengers = read_table(spark, data_dir, "passengers")
    return estimate_quantiles(passengers, ["pclass"], ["age", "fare"], PERCENTILES)


def validate_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each new passenger's values that would block scoring or be imputed."""
    new_passengers = read_table(spark, data_dir, "new_passengers")
    return find_scoring_problems(
        new_passengers, read_table(spark, data_dir, "passengers")
    )


def scoring_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each feature between the training and scoring data."""
    features = {column: finite_or_null(col(column)) for column in NUMERICS} | {
        f"{column}={value}": col(column).eqNullSafe(value).cast("double")
        for column, values in EXPECTED_CATEGORIES.items()
        for value in values
    }
    passengers = read_table(spark, data_dir, "passengers")
    return compute_feature_drift(
        passengers, read_table(spark, data_dir, "new_passengers"), features
    )
