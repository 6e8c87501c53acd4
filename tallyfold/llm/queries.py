"""Named queries over a corpus. Each takes a SparkSession and the directory of input tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text), ``embeddings`` (vec_id, embedding), ``conversations`` (conv_id, turn, role, text) and
``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, get, sha2, size, transform

from tallyfold.llm.bpe import with_token_ids
from tallyfold.llm.capture_index import build_capture_index
from tallyfold.llm.chat import rotate_perspectives
from tallyfold.llm.decontamination import with_contamination
from tallyfold.llm.minhash import MinHash
from tallyfold.llm.near_duplicates import near_duplicate_groups
from tallyfold.llm.neighbours import nearest_neighbours
from tallyfold.llm.path_templates import fit_template_tree
from tallyfold.llm.pii import with_personal_data
from tallyfold.llm.pii_patterns import PATTERNS
from tallyfold.llm.quality import fit_quality_model, is_held_out, with_quality
from tallyfold.llm.rule_ensemble import RuleEnsemble
from tallyfold.llm.token_counts import with_token_counts
from tallyfold.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    is_junk_page,
    with_url_verdict,
)
from tallyfold.llm.vocabularies import resolve_tokenizer_path
from tallyfold.llm.warc import read_warc, write_warc
from tallyfold.operators.execution import repartition_if_small
from tallyfold.sources.tables import table_path
from tallyfold.storage.folders import make_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _format_spans(spans_col: str, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    formatted = transform(
        spans_col, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and location of each document's 13-gram overlap with benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination_df = with_contamination(_read_documents(spark, data_dir), benchmark)
    return contamination_df.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans("spans", "start", "end").alias("hit_spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's emails, IP addresses, cards and phones, and list all detected PII spans."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("personal.certain", lambda span: span.kind == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    return with_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(_format_spans("personal.certain", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("personal.spans", "kind", "start", "end").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups, linking documents that share 80% of their word bigrams."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and find the longest prefix that fits a 1,024-token context."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    counts_df = with_token_counts(
        _read_documents(spark, data_dir), tokenizer_path, budgets=[CONTEXT_TOKENS]
    )
    return counts_df.select(
        "doc_id",
        "tokens.n_bytes",
        "tokens.n_tokens",
        (col("tokens.n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        get("tokens.fitting_chars", 0).alias("fitting_chars"),
    )


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded bytes."""
    ranks_path = resolve_tokenizer_path(ENCODING_RANKS)
    return with_token_ids(
        docs.select("doc_id", "text"), ranks_path, decode=True
    ).select(
        "doc_id",
        size("encoding.ids").cast("long").alias("n_tokens"),
        sha2("encoding.packed", 256).alias("ids_sha256"),
        sha2("encoding.decoded", 256).alias("decoded_sha256"),
        "encoding.ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    return encode_documents(_read_documents(spark, data_dir)).drop("ids")


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality model on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of a positive quality label from its text alone."""
    scored_df = with_quality(
        _read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "quality.score",
        col("quality.accepted").cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each speaker's perspective, with its loss mask spans."""
    examples = rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))
    return examples.withColumn("mask", _format_spans("mask", "start", "end"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its template's junk rate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    tree = fit_template_tree(pages, is_junk_page(col("html")))
    verdicts_df = with_url_verdict(pages.select("page_id", "url"), tree, URL_RULES)
    return verdicts_df.select("page_id", "judgement.*")


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back, and index them by URL and time."""
    warc_dir = make_scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    return build_capture_index(read_warc(spark, warc_dir, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "ordinal",
        "capture_no",
    )
