"""Convert raw documents into token IDs for language model training.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves its input columns. All stages accept an empty DataFrame, and null
text is treated as empty but remains null.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallyfold.llm.columns import unused_name
from tallyfold.llm.decontamination import with_contamination
from tallyfold.llm.near_duplicates import drop_near_duplicates
from tallyfold.llm.pii import with_personal_data
from tallyfold.llm.quality import with_quality
from tallyfold.llm.queries import (
    encode_documents,
    read_corpus_table,
    train_quality_model,
)
from tallyfold.operators.execution import repartition_if_small
from tallyfold.session import build_session
from tallyfold.storage.folders import materialize, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labelled documents in ``sf_dir``."""
    quality_col = unused_name(docs, "quality")
    scored_df = with_quality(docs, train_quality_model(spark, sf_dir), out=quality_col)
    return scored_df.filter(col(quality_col).accepted).drop(quality_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps the benchmark in ``sf_dir``."""
    result_col = unused_name(docs, "contamination")
    flagged_df = with_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), out=result_col
    )
    return flagged_df.filter(~col(result_col).contaminated).drop(result_col)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present."""
    pii_col = unused_name(docs, "personal")
    redacted = col(pii_col).redacted
    column_updates = {"text": coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = coalesce(length, "n_chars")
    return (
        with_personal_data(docs, out=pii_col).withColumns(column_updates).drop(pii_col)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with hashes of the IDs and their decoded bytes."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = repartition_if_small(read_corpus_table(spark, sf_dir, "documents"))
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="where the token ids go, replacing earlier ones")
    arguments = parser.parse_args()
    write_table(run(build_session(), arguments.tables), arguments.output)
