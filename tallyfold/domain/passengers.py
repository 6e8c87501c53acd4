"""Passenger validation rules and feature definitions for the survival model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from tallyfold.functions.numbers import finite_or_null, not_in
from tallyfold.functions.text import trim_whitespace
from tallyfold.learning.feature_spec import Category, FeatureSpec
from tallyfold.learning.logistic import NothingToLearn, require_both_labels
from tallyfold.learning.splits import TRAIN, assign_split
from tallyfold.operators.joins import join_lookup

PASSENGER_ID = "passenger_id"
LABEL = "survived"

SEXES = ("male", "female")
TICKET_CLASSES = (1, 2, 3)
PORTS = ("C", "Q", "S")
NUMERICS = ("age", "parch", "sibsp", "fare")

# The ticket class is used directly as its one-hot index, so index 0 is never set.
SURVIVAL_FEATURES = FeatureSpec(
    categories=(
        Category("sex"),
        Category("pclass", values=("0", "1", "2", "3")),
        Category("embarked", keep_other=True),
    ),
    numerics=NUMERICS,
)

# Maps column names to passenger CSV header names.
CSV_HEADER = {
    "passenger_id": "PassengerId",
    "survived": "Survived",
    "pclass": "Pclass",
    "full_name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sibsp": "SibSp",
    "parch": "Parch",
    "ticket": "Ticket",
    "fare": "Fare",
    "cabin": "Cabin",
    "embarked": "Embarked",
}


def _blocking_checks() -> dict[str, Column]:
    return {
        "bad_sex": not_in(col("sex"), SEXES),
        "bad_pclass": not_in(col("pclass"), TICKET_CLASSES),
        "missing_sibsp": isnull("sibsp"),
        "missing_parch": isnull("parch"),
    }


def is_scorable() -> Column:
    """Check that a passenger has an ID and valid values for all features that cannot be imputed."""
    scorable = isnotnull(PASSENGER_ID)
    for check_failed in _blocking_checks().values():
        scorable &= ~check_failed
    return scorable


def has_label() -> Column:
    """Check that a passenger has a 0/1 survival label."""
    return col(LABEL).isin(0, 1)


def is_trainable() -> Column:
    """Check that a passenger is both labelled and scorable."""
    return has_label() & is_scorable()


def split_trainable_passengers(passengers_df: DataFrame) -> DataFrame:
    """Return trainable passengers with their split in ``side``; raise on insufficient data."""
    trainable_df = passengers_df.filter(is_trainable()).withColumn(
        "side", assign_split(col(PASSENGER_ID))
    )
    require_both_labels(trainable_df, LABEL)
    if trainable_df.filter(col("side") == TRAIN).isEmpty():
        raise NothingToLearn("every usable passenger fell to the validation side")
    return trainable_df


def find_scoring_problems(
    new_passengers_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Return one row per new passenger and ``problem``; ``blocking`` problems prevent scoring."""
    known_ports_df = reference_df.select(
        "embarked", lit(True).alias("known_port")
    ).distinct()
    blocking_checks = _blocking_checks()
    checks = blocking_checks | {
        "missing_age": finite_or_null(col("age")).isNull(),
        "missing_fare": finite_or_null(col("fare")).isNull(),
        "missing_port": isnull("embarked"),
        "unseen_port": isnotnull("embarked") & isnull("known_port"),
    }
    failed_checks = array([when(condition, name) for name, condition in checks.items()])
    return (
        join_lookup(new_passengers_df, known_ports_df, ["embarked"])
        .select(PASSENGER_ID, explode(failed_checks).alias("problem"))
        .filter(isnotnull("problem"))
        .withColumn("blocking", col("problem").isin(*blocking_checks))
    )


def extract_title(full_name: Column) -> Column:
    """Extract the lowercase title from a ``Surname, Title. Given`` name, or null if absent."""
    title = regexp_extract(full_name, r"\A[^,]*+,([^.]*+)\.", 1)
    return nullif(lower(trim_whitespace(title)), lit(""))


def with_title(passengers_df: DataFrame) -> DataFrame:
    """Add ``title`` for use as an optional categorical feature."""
    return passengers_df.withColumn("title", extract_title(col("full_name")))
