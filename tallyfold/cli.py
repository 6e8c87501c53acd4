"""Keyword analytics and tabular classification as Spark jobs.

Paths can use any file system that Spark supports. Tables are stored as Parquet.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.domain.passengers import SURVIVAL_FEATURES
from tallyfold.domain.powers import UTILITY_LEVELS
from tallyfold.domain.reports import ReportSettings, keyword_contrast
from tallyfold.jobs import (
    count_merge,
    keyword_files,
    passenger_files,
    revisions,
    survival,
)
from tallyfold.jobs.catalogue import (
    CATALOGUE_TABLE,
    import_catalogue,
    list_class_powers,
    read_catalogue,
)
from tallyfold.jobs.classifier import train_classifier
from tallyfold.learning.feature_spec import Category, FeatureSpec, GroupFill
from tallyfold.learning.logistic import PRECISE_SOLVER_CONFIG, FAST_SOLVER_CONFIG
from tallyfold.learning.penalty import PENALTY_GRID, Penalty
from tallyfold.learning.term_model import TermModel
from tallyfold.plans.catalog import named_queries
from tallyfold.session import build_session
from tallyfold.sources.count_files import COMBINED_LINE_PATTERN, read_count_files
from tallyfold.sources.jdbc import equals_exactly, read_jdbc
from tallyfold.sources.lines import read_numbered_lines
from tallyfold.sources.tables import SCHEMAS
from tallyfold.storage.folders import write_table
from tallyfold.streaming.inbox import Inbox
from tallyfold.streaming.keywords import (
    start_daily_range_mix,
    start_keyword_counts,
    start_latest_keywords,
)
from tallyfold.streaming.survival import start_daily_accuracy, start_predictions

STREAMS = {
    "keyword-counts": start_keyword_counts,
    "latest-keywords": start_latest_keywords,
    "daily-range-mix": start_daily_range_mix,
    "daily-accuracy": start_daily_accuracy,
}


def _penalty(text: str) -> Penalty:
    return Penalty(*map(float, text.split(":")))


def _group_fill(text: str) -> GroupFill:
    column, group_keys = text.split(":")
    return GroupFill(column, tuple(group_keys.split(",")))


def _build_feature_spec(
    categories: Sequence[str], numerics: Sequence[str], fills: Sequence
) -> FeatureSpec:
    categorical_features = (Category(column, keep_other=True) for column in categories)
    return FeatureSpec(tuple(categorical_features), tuple(numerics), tuple(fills))


# argparse options for arguments that are not plain paths.
ARGUMENTS = {
    "query": {
        "choices": sorted(named_queries()),
        "metavar": "query",
        "help": "%(choices)s",
    },
    "stream": {"choices": sorted(STREAMS)},
    "files": {"type": int, "help": "number of output files (default: one per task)"},
    "save_to": {"help": "write the result there instead of showing its first rows"},
    "opening_counts": {"help": "count files that an empty store starts from"},
    "split_on": {"help": "an indexed integer column whose ranges are read in parallel"},
    "poll": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "database": {"help": "a JDBC URL, or the path of SQLite files"},
    "jdbc_class": {
        "help": "the Java class that serves the JDBC URL, if Java cannot tell"
    },
    "multi_line": {
        "action": "store_true",
        "help": "let quoted CSV fields hold line breaks",
    },
    "roc": {"nargs": "?", "help": "write the validation ROC curve there"},
    "grid": {"nargs": "+", "type": _penalty, "metavar": "REG[:L1_RATIO]"},
    "fills": {"nargs": "+", "type": _group_fill, "metavar": "COLUMN:KEY[,KEY]"},
    "converge": {
        "action": "store_true",
        "help": "fit to convergence, not for ten iterations",
    },
    "exclude_levels": {"nargs": "*", "type": int},
}


def _write_or_show(df: DataFrame, save_to: str | None = None) -> None:
    if save_to:
        write_table(df, save_to)
    else:
        df.show(truncate=False)


def run_query(
    spark: SparkSession, query: str, tables: str, save_to: str | None = None
) -> None:
    """Run a named query over a directory of input tables."""
    _write_or_show(named_queries()[query](spark, tables), save_to)


def class_powers(
    spark: SparkSession,
    database: str,
    classname: str,
    split_on: str | None = None,
    jdbc_class: str | None = None,
    save_to: str | None = None,
) -> None:
    """List the powers of one class from a catalogue database."""
    if database.startswith("jdbc:"):
        options = {"driver": jdbc_class} if jdbc_class else {}
        powers_df = read_jdbc(spark, database, CATALOGUE_TABLE, split_on, **options)
        filtered_df = powers_df.filter(equals_exactly(col("classname"), classname))
        _write_or_show(filtered_df.select("classname", "name", "level"), save_to)
    else:
        _write_or_show(list_class_powers(spark, database, classname), save_to)


def import_powers(spark: SparkSession, catalogue: str, table: str) -> None:
    """Import a SQLite catalogue into a table and show its schema with import statistics."""
    _write_or_show(import_catalogue(spark, catalogue, table))


def dump(
    spark: SparkSession, catalogue: str, lines: str, files: int | None = None
) -> None:
    """Dump a SQLite catalogue to keyword line files."""
    keyword_files.dump_lines(read_catalogue(spark, catalogue), lines, files)


def count(
    spark: SparkSession, lines: str, counts: str, files: int | None = None
) -> None:
    """Aggregate keyword line files into count files."""
    keyword_files.count_line_files(spark, lines, counts, files)


def report(
    spark: SparkSession,
    counts: str,
    sources: str,
    save_to: str | None = None,
    **settings
) -> None:
    """Build the three class reports from count files and a table of class sources."""
    sources_df = spark.read.parquet(sources)
    config = ReportSettings(**settings)
    _write_or_show(
        keyword_files.report_count_files(counts, sources_df, config), save_to
    )


def analyse(
    spark: SparkSession, catalogue: str, sources: str, output: str, **settings
) -> None:
    """Write a SQLite catalogue's keyword lines, counts and reports to one directory."""
    inputs = read_catalogue(spark, catalogue), spark.read.parquet(sources)
    _write_or_show(
        keyword_files.analyse_keywords(
            *inputs, output, ReportSettings(**settings)
        ).reports
    )


def contrast(
    spark: SparkSession,
    counts: str,
    sources: str,
    classes: Sequence[str] = (),
    keywords: Sequence[str] = (),
    exclude_levels: Sequence[int] = UTILITY_LEVELS,
    save_to: str | None = None,
) -> None:
    """Compare class keyword usage within each power source (default: all classes and keywords)."""
    inputs = read_count_files(
        spark, counts, grammar=COMBINED_LINE_PATTERN
    ), spark.read.parquet(sources)
    _write_or_show(
        keyword_contrast(*inputs, classes or None, keywords or None, exclude_levels),
        save_to,
    )


def load_counts(spark: SparkSession, counts: str, table: str, quarantine: str) -> None:
    """Load count files into a typed table, and quarantine malformed lines."""
    write_table(
        keyword_files.load_counts(read_numbered_lines(spark, counts), quarantine), table
    )


def merge_counts(
    spark: SparkSession, lines: str, store: str, opening_counts: str | None = None
) -> None:
    """Incrementally merge new keyword line files from a directory into a count store."""
    initial_counts_df = (
        read_count_files(spark, opening_counts) if opening_counts else None
    )
    count_merge.merge_dump_folder(spark, lines, store, initial_counts_df)


def upsert(spark: SparkSession, powers: str, scrapes: str, store: str) -> None:
    """Upsert a table of revisions into a store of powers."""
    revisions.upsert_revisions(
        spark.read.parquet(powers), spark.read.parquet(scrapes), store
    )


def refresh_counts(spark: SparkSession, powers: str, scrapes: str, store: str) -> None:
    """Refresh stored keyword counts from a table of revisions."""
    revisions.refresh_counts(
        spark.read.parquet(powers), spark.read.parquet(scrapes), store
    )


def ingest(spark: SparkSession, csv: str, table: str, quarantine: str) -> None:
    """Load passenger CSV files into a typed table, and quarantine malformed lines."""
    passenger_files.ingest_lines(read_numbered_lines(spark, csv), table, quarantine)


def export(spark: SparkSession, table: str, csv: str, files: int | None = None) -> None:
    """Export a passenger table as CSV files."""
    passengers_df = spark.read.schema(SCHEMAS["passengers"]).parquet(table)
    passenger_files.export_passengers(passengers_df, csv, files)


def train(
    spark: SparkSession,
    training_csv: str,
    model: str,
    roc: str | None = None,
    categories: Sequence[str] = (),
    numerics: Sequence[str] = (),
    fills: Sequence[GroupFill] = (),
    grid: Sequence[Penalty] = PENALTY_GRID,
    multi_line: bool = False,
) -> None:
    """Tune, evaluate and save a survival classifier, using the standard features by default."""
    spec = _build_feature_spec(categories, numerics, fills)
    spec = spec if spec.columns else replace(SURVIVAL_FEATURES, fills=spec.fills)
    paths = training_csv, model, roc
    _write_or_show(
        survival.train(
            spark, *paths, spec=spec, grid=grid, multi_line=multi_line
        ).report
    )


def backtest(spark: SparkSession, csv: str, model: str, output: str) -> None:
    """Score labelled passenger CSV files with a saved model and report metrics per file."""
    _write_or_show(survival.backtest(read_numbered_lines(spark, csv), model, output))


def train_table(
    spark: SparkSession,
    table: str,
    row_id: str,
    label: str,
    model: str,
    roc: str | None = None,
    categories: Sequence[str] = (),
    numerics: Sequence[str] = (),
    fills: Sequence[GroupFill] = (),
    grid: Sequence[Penalty] = PENALTY_GRID,
    converge: bool = False,
) -> None:
    """Tune, evaluate and save a classifier for any table with an integer ID and a 0/1 label."""
    inputs = (
        spark.read.parquet(table),
        _build_feature_spec(categories, numerics, fills),
        label,
        row_id,
    )
    solver_config = PRECISE_SOLVER_CONFIG if converge else FAST_SOLVER_CONFIG
    _write_or_show(
        train_classifier(*inputs, model, roc, grid=grid, effort=solver_config).report
    )


def score_table(
    spark: SparkSession, table: str, model: str, save_to: str | None = None
) -> None:
    """Append a saved classifier's margin, probability and prediction to every row of a table."""
    _write_or_show(
        TermModel.load(spark, model).score(spark.read.parquet(table)), save_to
    )


def run_stream(
    spark: SparkSession, stream: str, inbox: str, output: str, poll: str | None = None
) -> None:
    """Run a streaming query that updates its output from new files in a directory."""
    STREAMS[stream](spark, Inbox(inbox, poll_interval=poll), output).awaitTermination()


def predict_stream(
    spark: SparkSession, inbox: str, model: str, output: str, poll: str | None = None
) -> None:
    """Stream passenger tables from a directory and score them with a saved model."""
    classifier = TermModel.load(spark, model, SURVIVAL_FEATURES)
    start_predictions(
        spark, Inbox(inbox, poll_interval=poll), output, classifier
    ).awaitTermination()


COMMANDS: tuple[Callable, ...] = (
    run_query,
    class_powers,
    import_powers,
    dump,
    count,
    report,
    analyse,
    contrast,
    load_counts,
    merge_counts,
    upsert,
    refresh_counts,
    ingest,
    export,
    train,
    survival.predict,
    survival.train_and_predict,
    backtest,
    train_table,
    score_table,
    run_stream,
    predict_stream,
)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_options = ARGUMENTS.get(parameter.name, {})
    if parameter.kind is parameter.VAR_KEYWORD:
        for setting in inspect.signature(ReportSettings).parameters.values():
            _add_parameter(parser, setting)
    elif parameter.default is parameter.empty or arg_options.get("nargs") == "?":
        parser.add_argument(parameter.name, **arg_options)
    else:
        nargs_options = {"nargs": "+"} if isinstance(parameter.default, tuple) else {}
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, **(nargs_options | arg_options)
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand per function in ``COMMANDS``.

    Required parameters become positional arguments, and those with defaults become options.
    Functions that accept ``**kwargs`` also receive the report settings.
    """
    parser = argparse.ArgumentParser(prog="tallyfold", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(command=command)
        _session, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyfold").setLevel(logging.INFO)
    command = arguments.pop("command")
    command(SparkSession.getActiveSession() or build_session(), **arguments)
