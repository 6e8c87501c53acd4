"""What a query returns when its input cannot train a model."""

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyfold.learning.logistic import NothingToLearn
from tallyfold.sources.tables import create_summary_df

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def empty_if_no_training_data(schema: str) -> Callable[[Query], Query]:
    """Make a query warn and return no rows of ``schema`` where a training job would fail."""

    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NothingToLearn as reason:
                log.warning("%s has no rows: %s", query.__name__, reason)
                return create_summary_df(spark, [], schema)

        return guarded

    return decorate
