"""Encode columns as a sparse feature vector: one-hot categories, then standardised numerics.

Learned category slots (vector indices) are joined from a lookup table, so the query plan does not
grow with a column's cardinality. One aggregation fits all categorical columns and another fits
all numeric columns, for any number of overlapping samples at once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    nullif,
    posexplode,
    size,
    spark_partition_id,
    struct,
    when,
)

from tallyfold.functions.numbers import finite_or_null
from tallyfold.learning.feature_spec import FeatureSpec
from tallyfold.learning.vectors import FEATURES, sparse_vector, materialize_vectors
from tallyfold.operators.execution import run_steps_concurrently
from tallyfold.operators.joins import (
    broadcast_if_small,
    with_lookup_value,
    estimate_row_bytes,
)
from tallyfold.operators.profiling import sample_sd
from tallyfold.sources.tables import create_summary_df
from tallyfold.storage.folders import materialize

# Standardised values closer to 0 than this are rounding noise.
ZERO_TOLERANCE = 1e-9
SAMPLE_COLUMN = "_sample"
SLOTS_SCHEMA = "term string, slot int"
MEANS_SCHEMA = "term string, center double"


class ScalingStats(NamedTuple):
    """A numeric column's mean, and its sample standard deviation after mean imputation."""

    column: str
    mean: float
    sd: float

    def standardized(self) -> Column:
        """Return the z-score, or 0 for missing values and zero-variance columns."""
        if not self.sd:
            return lit(0.0)
        z_score = (finite_or_null(col(self.column)) - self.mean) / self.sd
        return when(F.abs(z_score) >= ZERO_TOLERANCE, z_score).otherwise(0.0)


@dataclass(frozen=True)
class Encoding:
    """A feature specification and its fitted state. ``rows`` is the training row count.

    ``starts`` holds the first slot of each categorical column, then the first numeric slot.
    ``slots`` maps each learned ``term`` to its ``slot``, and ``means`` maps each imputation
    group's ``term`` to its mean, ``center``.
    """

    spec: FeatureSpec
    rows: int
    starts: Sequence[int]
    scales: Sequence[ScalingStats]
    slots: DataFrame
    means: DataFrame

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return self.starts[-1] + len(self.scales)

    def terms(self) -> DataFrame:
        """Return each feature's ``term`` and ``slot``, and its input's ``center`` and ``spread``."""
        numerics = enumerate(self.scales, self.starts[-1])
        static_terms = [
            (column, slot, mean, sd) for slot, (column, mean, sd) in numerics
        ]
        for category, start, end in zip(
            self.spec.categories, self.starts, self.starts[1:]
        ):
            for slot, value in enumerate(category.values or (), start):
                static_terms.append((category.term(value), slot, 0.0, 1.0))
            if category.keep_other:
                static_terms.append((category.term(None), end - 1, 0.0, 1.0))
        schema = f"{SLOTS_SCHEMA}, center double, spread double"
        learned_terms_df = self.slots.select("*", lit(0.0), lit(1.0))
        return create_summary_df(self.slots.sparkSession, static_terms, schema).union(
            learned_terms_df
        )

    def with_entries(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a struct of the ``indices`` and ``values`` of each row's active slots.

        A categorical value with no slot adds no entry. Imputed columns replace the originals.
        """
        encoded_df = df
        for fill in self.spec.fills:
            global_mean_df = self.means.filter(col("term") == fill.overall_term).agg(
                F.max("center")
            )
            encoded_df = fill.apply(
                encoded_df, fill.own_term(), self.means, global_mean_df.scalar()
            )
        slots = []
        for category, start, end in zip(
            self.spec.categories, self.starts, self.starts[1:]
        ):
            if category.values is None:
                encoded_df = with_lookup_value(
                    encoded_df, category.own_term(), self.slots, f"_slot{len(slots)}"
                )
                slot = col(f"_slot{len(slots)}")
            else:
                values = lit(list(category.values)).cast("array<string>")
                slot = (
                    nullif(array_position(values, category.text()), lit(0)) + start - 1
                )
            slots.append(coalesce(slot, lit(end - 1)) if category.keep_other else slot)
        indices = array_compact(
            array(*slots, *map(lit, range(self.starts[-1], self.width)))
        )
        ones = array_repeat(lit(1.0), size("_indices") - len(self.scales))
        values = concat(ones, array(*(scale.standardized() for scale in self.scales)))
        vector = sparse_vector(self.width, col("_indices"), values).alias(FEATURES)
        return encoded_df.withColumn("_indices", indices).select(*df.columns, vector)

    def vectors(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Materialize ``features`` as an MLlib vector, along with ``keep_cols`` (default: all)."""
        return materialize_vectors(
            self.with_entries(df).select(*(keep_cols or df.columns), FEATURES)
        )


def _impute_group_means(
    sampled_df: DataFrame, spec: FeatureSpec
) -> tuple[DataFrame, DataFrame]:
    """Impute missing values with per-sample group means. Return the imputed rows and the means."""
    means_df = create_summary_df(
        sampled_df.sparkSession, [], f"{SAMPLE_COLUMN} int, {MEANS_SCHEMA}"
    )
    for fill in spec.fills:
        term = explode(array(fill.own_term(), lit(fill.overall_term))).alias("term")
        groups = sampled_df.select(SAMPLE_COLUMN, fill.column, term).groupBy(
            SAMPLE_COLUMN, "term"
        )
        center = avg(finite_or_null(col(fill.column))).alias("center")
        group_means_df = materialize(groups.agg(center).dropna(), "group-means")
        global_means = group_means_df.filter(col("term") == fill.overall_term).select(
            SAMPLE_COLUMN, "center"
        )
        global_means = global_means.agg(
            map_from_entries(collect_list(struct("*")))
        ).scalar()
        lookup_df = broadcast_if_small(
            group_means_df.select(concat_ws(" ", SAMPLE_COLUMN, "term"), "center")
        )
        join_key = concat_ws(" ", SAMPLE_COLUMN, fill.own_term())
        sampled_df = fill.apply(
            sampled_df, join_key, lookup_df, global_means[col(SAMPLE_COLUMN)]
        )
        means_df = means_df.union(group_means_df)
    return sampled_df, broadcast_if_small(means_df) if spec.fills else means_df


def _fit_scaling_stats(
    sampled_df: DataFrame, columns: Sequence[str], num_samples: int
) -> list[tuple]:
    """Return the row count and scaling statistics of each sample."""
    values = [finite_or_null(col(column)) for column in columns]
    moments = (struct(count(value), avg(value), sample_sd(value)) for value in values)
    sample_stats = [
        (0, [ScalingStats(column, 0.0, 0.0) for column in columns])
    ] * num_samples
    for sample_id, row_count, *column_stats in (
        sampled_df.groupBy(SAMPLE_COLUMN).agg(count("*"), *moments).collect()
    ):
        scales = []
        for column, (valid_count, mean, sd) in zip(columns, column_stats):
            # Mean imputation increases the count but not the sum of squared deviations.
            imputed_sd = (
                sd * math.sqrt((valid_count - 1) / (row_count - 1)) if sd else 0.0
            )
            scales.append(ScalingStats(column, mean or 0.0, imputed_sd))
        sample_stats[sample_id] = row_count, scales
    return sample_stats


def _rank_values(sampled_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Materialize the values to index in slot order, numbered by ``serial`` within each ``run``."""
    terms = [
        lit(None) if c.values is not None else c.own_term() for c in spec.categories
    ]
    values_df = sampled_df.select(
        SAMPLE_COLUMN, posexplode(array(*terms)).alias("category", "term")
    )
    counts_df = values_df.dropna().groupBy(*values_df.columns).count()
    sorted_df = counts_df.orderBy(
        SAMPLE_COLUMN, "category", desc("count"), "term"
    ).drop("count")
    position_cols = {
        "run": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols), "categories")


def _fit_category_indices(
    sampled_df: DataFrame, spec: FeatureSpec, num_samples: int
) -> list[tuple]:
    """Return each sample's start slots per categorical column and its slot lookup table.

    Only summary statistics of each sorted run are collected to the driver, never the values.
    """
    spark = sampled_df.sparkSession
    keys = [SAMPLE_COLUMN, "category", "run"]
    runs = []
    if any(category.values is None for category in spec.categories):
        ranked_df = _rank_values(sampled_df, spec)
        run_aggs = (
            count("*"),
            F.min("serial"),
            F.sum(estimate_row_bytes("term", "serial")),
        )
        runs = sorted(ranked_df.groupBy(*keys).agg(*run_aggs).collect())
    sample_indices = []
    for sample_id in range(num_samples):
        sample_runs = [run[1:] for run in runs if run[0] == sample_id]
        widths = [
            len(category.values or ()) + category.keep_other
            for category in spec.categories
        ]
        for category, _, length, *_ in sample_runs:
            widths[category] += length
        starts = list(accumulate(widths, initial=0))
        offsets, next_slots = [], starts.copy()
        for category, run, length, first_serial, _ in sample_runs:
            offsets.append(
                (sample_id, category, run, next_slots[category] - first_serial)
            )
            next_slots[category] += length
        slots_df = create_summary_df(spark, [], SLOTS_SCHEMA)
        if offsets:
            schema = f"{SAMPLE_COLUMN} int, category int, run int, shift long"
            joined_df = ranked_df.join(create_summary_df(spark, offsets, schema), keys)
            slots_df = joined_df.selectExpr("term", "int(serial + shift) slot")
        sample_indices.append(
            (starts, broadcast_if_small(slots_df, sum(run[-1] for run in sample_runs)))
        )
    return sample_indices


def fit_encodings(
    df: DataFrame, spec: FeatureSpec, sample_filters: Sequence[Column]
) -> list[Encoding]:
    """Fit one encoding per filter on the rows that match it, sharing the passes over the data."""
    sample_ids = array(
        *(when(condition, i) for i, condition in enumerate(sample_filters))
    )
    sampled_df = df.withColumn(SAMPLE_COLUMN, explode(sample_ids)).filter(
        isnotnull(SAMPLE_COLUMN)
    )
    sampled_df, means_df = _impute_group_means(sampled_df, spec)
    scaling_stats, category_indices = run_steps_concurrently(
        df.sparkSession,
        lambda: _fit_scaling_stats(sampled_df, spec.numerics, len(sample_filters)),
        lambda: _fit_category_indices(sampled_df, spec, len(sample_filters)),
    )
    return [
        Encoding(
            spec,
            row_count,
            starts,
            scales,
            slots_df,
            means_df.filter(col(SAMPLE_COLUMN) == i).drop(SAMPLE_COLUMN),
        )
        for i, ((row_count, scales), (starts, slots_df)) in enumerate(
            zip(scaling_stats, category_indices)
        )
    ]


def fit_encoding(df: DataFrame, spec: FeatureSpec) -> Encoding:
    """Fit category slots, means and standard deviations using only the rows of ``df``."""
    return fit_encodings(df, spec, [lit(True)])[0]
