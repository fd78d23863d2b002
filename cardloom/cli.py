"""Card features and loyalty predictions from purchase logs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cardloom import schemas
from cardloom.model.boosting import BoostedModel
from cardloom.model.settings import QUICK_SETTINGS, TreeSettings
from cardloom.plans import (
    audits,
    cards,
    csv_import,
    incremental,
    ingest,
    prepared_logs,
    spending,
    training,
)
from cardloom.plans.presets import AS_OF
from cardloom.queries import (
    features,
    loading,
    modelling,
    preparation,
    profiling,
    updates,
)
from cardloom.session import build_session
from cardloom.sources.csv_files import read_lines
from cardloom.sources.store import Store
from cardloom.sources.tables import InputFolder, read_table
from cardloom.streaming import closed_months, jobs, scoring
from cardloom.streaming.connect import run_available_now, read_parquet_stream

MAX_DISPLAY_ROWS = 50

Options = argparse.Namespace

_PATH_OPTION_HELP = {
    "data": "folder of input tables, as Parquet or CSV",
    "features": "feature folder",
    "model": "folder of one saved model",
    "models": "folder of stored fold models",
    "results": "folder for predictions and reports",
    "cards": "table or CSV file of labelled cards",
    "files": "folder of raw CSV files",
    "purchases": "table or CSV file of purchases",
    "landing": "folder in which deliveries land",
    "store": "folder of the tables that the job keeps",
    "to": "folder in which the tables are written",
}
_INCREMENTAL_TABLES = {
    "cards": incremental.CardFeatureTable,
    "months": incremental.MonthlyStatsTable,
}
_PURCHASE_STREAMS = {
    "clean": lambda stream, store: jobs.clean_transactions(stream, store.folder),
    "card-profile": jobs.card_profile,
    "period-stats": jobs.period_stats,
    "closed-months": closed_months.publish_closed_months,
}


def build_features(spark: SparkSession, options: Options) -> DataFrame:
    """Write the six spending tables, and on request the table of habits, into a feature folder."""
    inputs = InputFolder(spark, options.data)
    logs = inputs.history(), inputs.new()
    how = options.features, options.as_of, options.format, options.resume
    if options.habits:
        return training.write_feature_sets(
            inputs.train(), inputs.test(), *logs, *how
        ).summary()
    return spending.build_feature_folder(*logs, *how).summary()


def prepare_logs(spark: SparkSession, options: Options) -> DataFrame:
    """Write both logs imputed, encoded and narrow, with the levels that later purchases get too."""
    logs = InputFolder(spark, options.data).logs()
    prepared_logs.prepare_logs(**logs, folder=options.to)
    return prepared_logs.describe_prepared(spark, options.to, list(logs))


def prepare_later(spark: SparkSession, options: Options) -> DataFrame:
    """Add a table of later purchases to a folder of prepared logs."""
    later = read_table(spark, options.purchases, schemas.TRANSACTIONS)
    prepared_logs.prepare_incremental_log(later, options.to, options.name)
    return prepared_logs.describe_prepared(spark, options.to, [options.name])


def encode_logs(spark: SparkSession, options: Options) -> DataFrame:
    """Write both logs with indicators for the levels of history, imputing nothing."""
    encode = (
        prepared_logs.encode_logs_sparsely
        if options.sparse
        else prepared_logs.encode_logs
    )
    return encode(InputFolder(spark, options.data).logs(), options.columns, options.to)


def narrow_logs(spark: SparkSession, options: Options) -> DataFrame:
    """Write both logs in the narrowest numeric types."""
    return prepared_logs.downcast_logs(
        InputFolder(spark, options.data).logs(), options.to
    )


def train(spark: SparkSession, options: Options) -> None:
    """Cross-validate from stored features; write the score, importances and predictions."""
    inputs = InputFolder(spark, options.data)
    training.cv_train_score(
        inputs.train(),
        inputs.test(),
        options.features,
        options.results,
        _build_tree_settings(options),
        options.models,
        options.as_of,
    )


def fit(spark: SparkSession, options: Options) -> None:
    """Fit one model on all labelled cards from stored features, and save it."""
    labelled = cards.with_card_set(
        cards.labelled(InputFolder(spark, options.data).train()), "train"
    )
    tables = training.load_feature_tables(spark, options.features)
    table = training.model_table(labelled, tables, options.as_of)
    training.fit_model(table, _build_tree_settings(options)).save(spark, options.model)


def score(spark: SparkSession, options: Options) -> None:
    """Score the test cards with stored fold models and stored features."""
    tables = training.load_feature_tables(spark, options.features)
    test = cards.with_card_set(InputFolder(spark, options.data).test(), "test")
    table = training.with_features(test, tables, options.as_of)
    training.score_with_saved_folds(table, options.models, options.results)


def predict_from_raw(spark: SparkSession, options: Options) -> None:
    """Go from the four raw inputs to predictions in one run, storing no features."""
    inputs = InputFolder(spark, options.data)
    raw = inputs.train(), inputs.test(), inputs.history(), inputs.new()
    training.raw_to_predictions(
        *raw, options.results, _build_tree_settings(options), options.as_of
    )


def report(spark: SparkSession, options: Options) -> DataFrame:
    """Profile a table of labelled cards."""
    return audits.card_table_report(
        read_table(spark, options.cards, schemas.TRAIN_CARDS)
    )


def load_cards(spark: SparkSession, options: Options) -> DataFrame:
    """Load both card tables, reporting unreadable activation dates."""
    inputs = InputFolder(spark, options.data)
    return cards.load_cards(
        inputs.train(), inputs.test(), options.as_of, options.strict
    )


def validate(spark: SparkSession, options: Options) -> DataFrame:
    """List the faulty lines of raw purchase files."""
    faulty = ingest.find_malformed_lines(read_lines(spark, options.files))
    return faulty.select("file_name", "line_no", "line_text", "reason", "file_path")


def import_csv(spark: SparkSession, options: Options) -> DataFrame:
    """Import CSV files that come without a schema, each whole or not at all."""
    return csv_import.import_folder(spark, options.files, options.to, options.strict)


def ingest_files(spark: SparkSession, options: Options) -> DataFrame:
    """Load the raw purchase files that the store does not have yet."""
    store = Store(spark, options.store)
    ingest.ingest_folder(options.files, store)
    return ingest.read_ledger(store)


def apply_late(spark: SparkSession, options: Options) -> DataFrame:
    """Bring a stored feature table up to date with the late deliveries."""
    inputs = InputFolder(spark, options.data)
    table = _INCREMENTAL_TABLES[options.table](Store(spark, options.store))
    table.load_history(inputs.history())
    table.apply_deliveries(inputs.late())
    return table.read()


def stream(spark: SparkSession, options: Options) -> None:
    """Process what lands in a folder: CSV files for `ingest`, Parquet for the other jobs."""
    store = Store(spark, options.store)
    if options.job == "ingest":
        job = jobs.ingest_files(spark.readStream.text(options.landing), store)
    else:
        deliveries = read_parquet_stream(spark, options.landing, schemas.TRANSACTIONS)
        job = _PURCHASE_STREAMS[options.job](deliveries, store)
    _run_stream(job, options)


def stream_approval(spark: SparkSession, options: Options) -> DataFrame:
    """Keep the daily approval rates of train, test and unlisted cards from landing purchases."""
    inputs = InputFolder(spark, options.data)
    store = Store(spark, options.store)
    deliveries = read_parquet_stream(spark, options.landing, schemas.TRANSACTIONS)
    _run_stream(
        jobs.daily_approval(deliveries, inputs.train(), inputs.test(), store), options
    )
    return jobs.read_daily_approval(store)


def stream_scores(spark: SparkSession, options: Options) -> DataFrame:
    """Keep the test cards' scores from a saved model current as their late purchases land."""
    inputs = InputFolder(spark, options.data)
    store = Store(spark, options.store)
    model = BoostedModel.load(spark, options.model)
    tables = training.load_feature_tables(spark, options.features)
    followed = training.with_features(
        cards.with_card_set(inputs.test(), "test"), tables, options.as_of
    )
    recipe = replace(spending.FULL_CONFIG, as_of=options.as_of)
    scoring.initialize_tracked_cards(followed, inputs.history(), model, store, recipe)
    deliveries = read_parquet_stream(spark, options.landing, schemas.TRANSACTIONS)
    _run_stream(scoring.rescore_cards(deliveries, model, store, recipe), options)
    return store.read(scoring.PREDICTIONS_TABLE)


def read_store(spark: SparkSession, options: Options) -> DataFrame:
    """Read the current rows of a table in a store."""
    return Store(spark, options.store).read(options.table)


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one of the ready-made queries."""
    return get_query_registry()[options.name](spark, options.data)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    return {
        name: function
        for module in (features, loading, modelling, preparation, profiling, updates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """The command line: one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cardloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        for path in paths:
            own.add_argument(f"--{path}", required=True, help=_PATH_OPTION_HELP[path])
        if inspect.signature(run).return_annotation is DataFrame:
            own.add_argument(
                "--out", help="write the result to this new Parquet folder"
            )
        return own

    building = command(build_features, "data", "features")
    building.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    building.add_argument("--resume", action="store_true", help="keep finished tables")
    building.add_argument(
        "--habits", action="store_true", help="store feature set 2 as well"
    )

    command(prepare_logs, "data", "to")
    command(prepare_later, "purchases", "to").add_argument(
        "name", help="name of the new table"
    )
    command(narrow_logs, "data", "to")
    encoding = command(encode_logs, "data", "to")
    encoding.add_argument("--columns", nargs="+", default=preparation.FITTED_CATEGORIES)
    encoding.add_argument(
        "--sparse", action="store_true", help="store positions, not indicators"
    )

    validating = command(train, "data", "features", "results")
    validating.add_argument(
        "--models", help="store the folds here, and resume from those stored"
    )
    fitting = [
        validating,
        command(fit, "data", "features", "model"),
        command(predict_from_raw, "data", "results"),
    ]
    for own in fitting:
        _add_tree_options(own)
    predicting = command(score, "data", "features", "models", "results")

    command(report, "cards")
    checking = command(load_cards, "data")
    checking.add_argument(
        "--strict", action="store_true", help="stop at an unreadable date"
    )
    command(validate, "files")
    importing = command(import_csv, "files", "to")
    importing.add_argument(
        "--strict", action="store_true", help="stop at a refused file"
    )
    command(ingest_files, "files", "store")
    command(apply_late, "data", "store").add_argument(
        "table", choices=_INCREMENTAL_TABLES
    )

    streaming = command(stream, "landing", "store")
    streaming.add_argument("job", choices=["ingest", *_PURCHASE_STREAMS])
    rescoring = command(stream_scores, "data", "features", "model", "landing", "store")
    for own in (
        streaming,
        rescoring,
        command(stream_approval, "data", "landing", "store"),
    ):
        own.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
    for own in (building, *fitting, predicting, checking, rescoring):
        own.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=AS_OF,
            help="day on which ages are measured",
        )

    command(read_store, "store").add_argument("table")
    command(query, "data").add_argument(
        "name", choices=sorted(get_query_registry()), metavar="NAME"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command. Its result, if it has one, is written to `--out` or else shown."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardloom").setLevel(logging.INFO)
    result = options.run(build_session("cardloom"), options)
    if result is None:
        return
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _run_stream(job: DataStreamWriter, options: Options) -> None:
    if options.every:
        job.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(job)


def _add_tree_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("tree settings")
    group.add_argument(
        "--quick", action="store_true", help="start from few, shallow trees"
    )
    for setting in fields(TreeSettings):
        flag = "--" + setting.name.replace("_", "-")
        group.add_argument(
            flag, type=type(setting.default), help=f"default {setting.default}"
        )


def _build_tree_settings(options: Options) -> TreeSettings:
    given = {
        setting.name: getattr(options, setting.name) for setting in fields(TreeSettings)
    }
    base = QUICK_SETTINGS if options.quick else TreeSettings()
    return replace(
        base, **{name: value for name, value in given.items() if value is not None}
    )
