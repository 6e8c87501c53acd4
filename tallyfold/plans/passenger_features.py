"""Queries for each feature engineering step, from passenger columns to feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    nullif,
    sequence,
    size,
    when,
)

from tallyfold.domain.passengers import (
    NUMERICS,
    PASSENGER_ID,
    SURVIVAL_FEATURES,
    is_scorable,
    is_trainable,
    extract_title,
)
from tallyfold.learning.encoder_stage import FeatureEncoder, FeatureEncoderModel
from tallyfold.learning.feature_spec import FeatureSpec
from tallyfold.learning.features import Encoding, fit_encoding
from tallyfold.learning.splits import TRAIN, assign_fold, assign_split
from tallyfold.operators.categories import index_category, fit_category_indices
from tallyfold.operators.execution import compute_once
from tallyfold.operators.imputing import impute_group_mean, impute_mean
from tallyfold.operators.joins import join_lookup
from tallyfold.sources.tables import read_table
from tallyfold.sources.writing import set_aside
from tallyfold.storage.folders import make_scratch_folder


def _explode_one_hot_slots(passengers: DataFrame, encoding: Encoding) -> DataFrame:
    """Return one row per vector slot, including zeros, for passengers with every category encoded."""
    encoded = encoding.with_entries(passengers).select(PASSENGER_ID, "features.*")
    entries = compute_once(encoded, indices=col("indices"), values=col("values"))
    fully_encoded = entries.filter(size("indices") == len(encoding.spec.columns))
    slots = fully_encoded.withColumn("slot", explode(sequence(lit(0), col("size") - 1)))
    value = get("values", array_position("indices", col("slot")).cast("int") - 1)
    return slots.select(
        PASSENGER_ID, "slot", coalesce(value, lit(0.0)).alias("slot_value")
    )


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign passengers to an 80/20 train/validation split, and training rows to one of three folds."""
    passenger_id = col(PASSENGER_ID)
    return (
        read_table(spark, data_dir, "passengers")
        .select(passenger_id, assign_split(passenger_id).alias("side"))
        .withColumn("fold", when(col("side") == TRAIN, assign_fold(passenger_id)))
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new passengers' sex and port with indices fitted on the labelled passengers.

    Unknown ports map to an extra index, while rows with an unknown sex are quarantined.
    """
    indices = fit_category_indices(
        read_table(spark, data_dir, "passengers"), ["sex", "embarked"]
    )
    sex_indexed = index_category(
        read_table(spark, data_dir, "new_passengers"), indices, "sex"
    )
    quarantine_path = f"{make_scratch_folder(spark, 'indexing')}/unknown-sex"
    valid_rows, _ = set_aside(sex_indexed, isnotnull("sex_index"), quarantine_path)
    indexed = index_category(valid_rows, indices, "embarked", keep_other=True)
    return indexed.select(PASSENGER_ID, "sex_index", "embarked_index")


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each trainable passenger's sex, ticket class and port, one row per slot."""
    training_rows = read_table(spark, data_dir, "passengers").filter(is_trainable())
    encoding = fit_encoding(training_rows, FeatureSpec(SURVIVAL_FEATURES.categories))
    column_index = sum(
        (col("slot") >= offset).cast("int") for offset in encoding.starts[1:]
    )
    return _explode_one_hot_slots(training_rows, encoding).select(
        PASSENGER_ID,
        get(lit(encoding.spec.columns), column_index).alias("column_name"),
        (col("slot") - get(lit(encoding.starts), column_index)).alias("slot"),
        col("slot_value").cast("int"),
    )


def impute_age_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages and fares with the overall mean and add missing-value indicators."""
    imputed = impute_mean(read_table(spark, data_dir, "passengers"), ["age", "fare"])
    return imputed.select(
        PASSENGER_ID, "age_filled", "fare_filled", "age_missing", "fare_missing"
    )


def impute_age_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the mean for the same ticket class and sex."""
    imputed = impute_group_mean(
        read_table(spark, data_dir, "passengers"), "age", ["pclass", "sex"]
    )
    return imputed.select(PASSENGER_ID, "age_filled", "filled_from")


def standardize_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the four numeric features after imputing missing values."""
    passengers = read_table(spark, data_dir, "passengers")
    valid_rows = passengers.filter(isnotnull("sibsp") & isnotnull("parch"))
    scalers = fit_encoding(valid_rows, FeatureSpec(numerics=NUMERICS)).scales
    return valid_rows.select(
        PASSENGER_ID,
        *(scaler.standardized().alias(f"{scaler.column}_z") for scaler in scalers),
    )


def passenger_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's feature vector for each trainable passenger, one row per slot."""
    training_rows = read_table(spark, data_dir, "passengers").filter(is_trainable())
    return _explode_one_hot_slots(
        training_rows, fit_encoding(training_rows, SURVIVAL_FEATURES)
    )


def reloaded_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for new passengers using a saved and reloaded encoder."""
    path = f"{make_scratch_folder(spark, 'features')}/encoder"
    training_rows = read_table(spark, data_dir, "passengers").filter(is_trainable())
    FeatureEncoder(SURVIVAL_FEATURES).fit(training_rows).write().overwrite().save(path)
    encoding = FeatureEncoderModel.load(path).encoding
    new_passengers = read_table(spark, data_dir, "new_passengers")
    return _explode_one_hot_slots(new_passengers.filter(is_scorable()), encoding)


def extract_passenger_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each passenger's title as an additional categorical feature, with its frequency."""
    passengers = read_table(spark, data_dir, "passengers")
    titles = passengers.select(
        PASSENGER_ID, extract_title(col("full_name")).alias("title")
    )
    title_count = nullif(count("title"), lit(0)).alias("title_count")
    return join_lookup(titles, titles.groupBy("title").agg(title_count), ["title"])
