"""MLlib pipeline stage for feature encoding, with standard save and load support."""

from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
)
from pyspark.sql import DataFrame

from tallyfold.learning.feature_spec import FeatureSpec
from tallyfold.learning.features import (
    MEANS_SCHEMA,
    SLOTS_SCHEMA,
    Encoding,
    ScalingStats,
    fit_encoding,
)
from tallyfold.operators.joins import broadcast_if_small

_TABLE_SCHEMAS = {"slots": SLOTS_SCHEMA, "means": MEANS_SCHEMA}


class _EncoderModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        encoding = self.instance.encoding
        metadata = [
            asdict(encoding.spec),
            encoding.rows,
            encoding.starts,
            encoding.scales,
        ]
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"encoding": metadata}
        )
        for name in _TABLE_SCHEMAS:
            getattr(encoding, name).write.parquet(f"{path}/{name}")


class _EncoderModelReader(MLReader):
    def load(self, path: str) -> "FeatureEncoderModel":
        spark = self.sparkSession
        spec, row_count, offsets, scales = DefaultParamsReader.loadMetadata(
            path, spark
        )["encoding"]
        metadata = (
            FeatureSpec.from_dict(spec),
            row_count,
            offsets,
            [ScalingStats(*stats) for stats in scales],
        )
        tables = (
            spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{path}/{name}")
            for name in _TABLE_SCHEMAS
        )
        return FeatureEncoderModel(
            Encoding(*metadata, *map(broadcast_if_small, tables))
        )


class FeatureEncoderModel(Model, MLReadable, MLWritable):
    """Model that adds a ``features`` column using a fitted encoding."""

    def __init__(self, encoding: Encoding):
        super().__init__()
        self.encoding = encoding

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoding.vectors(dataset)

    def write(self) -> DefaultParamsWriter:
        return _EncoderModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EncoderModelReader()


class FeatureEncoder(Estimator):
    """Estimator that wraps ``fit_encoding`` for use as the first stage of a pipeline."""

    def __init__(self, spec: FeatureSpec):
        super().__init__()
        self.spec = spec

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        return FeatureEncoderModel(fit_encoding(dataset, self.spec))
