"""Specify a model's input columns and the names of the terms derived from them."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, to_json

from tallyfold.functions.numbers import finite_or_null
from tallyfold.operators.joins import with_lookup_value


@dataclass(frozen=True)
class Category:
    """A one-hot encoded categorical column whose values are compared as strings.

    ``values`` sets the vocabulary. If None, it is learned and ordered by descending frequency,
    with ties broken by code point. ``keep_other`` adds a final slot for null and unknown values.
    """

    column: str
    values: tuple[str, ...] | None = None
    keep_other: bool = False

    def text(self) -> Column:
        """Cast the column to a string for comparison with the vocabulary."""
        return col(self.column).cast("string")

    def term(self, value: str | None) -> str:
        """Return the term name for a value, or for the "other" slot if ``value`` is None."""
        return f"{self.column}_other" if value is None else f"{self.column}={value}"

    def own_term(self) -> Column:
        """Return the term name for each row's value, or null if the value is null."""
        return concat(lit(self.term("")), self.text())


@dataclass(frozen=True)
class GroupFill:
    """Impute missing numeric values with the group mean, falling back to the overall mean."""

    column: str
    keys: tuple[str, ...]

    @property
    def overall_term(self) -> str:
        """The term name under which a model stores the overall mean."""
        return f"{self.column}@"

    def own_term(self) -> Column:
        """Return the term name under which a model stores each row's group mean."""
        group_keys = array(*(col(key).cast("string") for key in self.keys))
        return concat(lit(self.overall_term), to_json(group_keys))

    def apply(
        self, df: DataFrame, join_key: Column, means_df: DataFrame, overall_mean: Column
    ) -> DataFrame:
        """Impute the column from a (key, mean) lookup table, falling back to ``overall_mean``."""
        imputed = coalesce(finite_or_null(col(self.column)), "_mean", overall_mean)
        return (
            with_lookup_value(df, join_key, means_df, "_mean")
            .withColumn(self.column, imputed)
            .drop("_mean")
        )


@dataclass(frozen=True)
class FeatureSpec:
    """The ordered input columns of the feature vector and their group imputation rules."""

    categories: tuple[Category, ...] = ()
    numerics: tuple[str, ...] = ()
    fills: tuple[GroupFill, ...] = ()

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        """Rebuild a spec from ``dataclasses.asdict`` output, including after a JSON round trip."""

        def lists_to_tuples(fields: dict) -> dict:
            return {
                k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()
            }

        return cls(
            tuple(
                Category(**lists_to_tuples(category)) for category in data["categories"]
            ),
            tuple(data["numerics"]),
            tuple(
                GroupFill(**lists_to_tuples(imputation)) for imputation in data["fills"]
            ),
        )

    @property
    def columns(self) -> list[str]:
        """The names of all input columns."""
        return [*(category.column for category in self.categories), *self.numerics]

    def without(self, column: str) -> Self:
        """Return a copy of the spec without the given column's features."""
        return type(self)(
            tuple(
                category for category in self.categories if category.column != column
            ),
            tuple(name for name in self.numerics if name != column),
            tuple(
                imputation for imputation in self.fills if imputation.column != column
            ),
        )
