"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tocsin.jobs import (
    acceptance,
    corrections,
    dashboard,
    etl,
    publishing,
    refresh,
    scoring,
    tables,
    training,
    vocabulary,
)
from tocsin.ml.classifier import Classifier, ModelSettings
from tocsin.ml.features import FeatureSettings
from tocsin.ml.forest import ForestSettings
from tocsin.ml.selection import FULL_GRID
from tocsin.operators.analyzer import TOKENIZERS, Analyzer
from tocsin.plans.catalog import PLANS
from tocsin.session import build_session, create_local_df
from tocsin.sources.inputs import read_parquet
from tocsin.sources.store import TableNotFoundError, Store
from tocsin.sources.word_lists import build_training_analyzer
from tocsin.streaming import corrections as correction_stream
from tocsin.streaming import dashboard as dashboard_stream
from tocsin.streaming import etl as etl_stream
from tocsin.streaming import quality, requests
from tocsin.streaming.sink import TriggerConfig

ARGUMENTS = {
    "messages": {"help": "file or folder of message records"},
    "categories": {"help": "file or folder of label records"},
    "store": {"help": "folder of the stored tables"},
    "output": {"help": "folder of the store that receives the result"},
    "model": {"help": "folder of the saved model"},
    "requests": {"help": "Parquet file or folder of submitted texts"},
    "corrections": {"help": "Parquet file or folder of label corrections"},
    "reviews": {"help": "Parquet folder of spot checks"},
    "past_models": {
        "help": "Parquet file or folder with the labels of each checked model"
    },
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "namespace": {"help": "database of the catalog that receives the tables"},
    "statement": {"help": "SQL over the stored tables"},
    "text": {"help": "a message to classify"},
    "name": {
        "choices": list(PLANS),
        "metavar": "name",
        "help": "a plan that 'plans' lists",
    },
    "data": {"help": "folder with one <table>.parquet per input table"},
    "--save": {
        "help": "folder of a store that receives the result as a table of the plan's name"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of quarantining it",
    },
    "--word-lists": {
        "help": "folder with the tables stop_words, lexicon and irregular_forms"
    },
    "--tokenizer": {"choices": list(TOKENIZERS), "default": "word_tokens"},
    "--trees": {"type": int, "default": ForestSettings.trees},
    "--min-split": {
        "type": int,
        "default": 2,
        "help": "fewest examples a node needs to be split",
    },
    "--sample-rate": {
        "type": float,
        "default": 1.0,
        "help": "share of the examples per tree",
    },
    "--max-ngram": {"type": int, "default": FeatureSettings.max_ngram},
    "--max-terms": {
        "type": int,
        "help": "keep only this many terms; by default all are kept",
    },
    "--min-doc-freq": {"type": int, "default": FeatureSettings.min_doc_freq},
    "--branch": {
        "type": int,
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("SHORTEST", "LONGEST"),
        "help": "the n-gram range of a feature branch; give it once per branch",
    },
    "--id-column": {
        "help": "find the columns by their header names, with this one as the id"
    },
    "--full-grid": {
        "action": "store_true",
        "help": "search 18 settings instead of the given one",
    },
    "--update": {
        "action": "store_true",
        "help": "count only the messages added since last time",
    },
    "--run-id": {
        "required": True,
        "help": "pass the same id again to resume a stopped run",
    },
    "--interval": {
        "help": "keep running, e.g. '10 seconds'; by default stop when caught up"
    },
    "--files-per-batch": {"type": int},
}
_ANALYZER_ARGS = "--word-lists --tokenizer"
_FEATURE_ARGS = "--max-ngram --min-doc-freq --max-terms --branch"
_MODEL_ARGS = f"{_ANALYZER_ARGS} {_FEATURE_ARGS} --trees --min-split --sample-rate"
_STREAM_ARGS = "output checkpoint --interval --files-per-batch"

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="tocsin", description="Message analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="the most rows to print per table"
    )
    parser.add_argument(
        "--web-ui", action="store_true", help="serve Spark's web pages meanwhile"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tocsin").setLevel(logging.INFO)
    try:
        args.run(build_session(web_ui=args.web_ui), args)
    except (etl.InvalidInput, TableNotFoundError, FileNotFoundError) as error:
        print(f"tocsin: {error}", file=sys.stderr)
        return 1
    return 0


def _command(name: str, arg_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arg_names.split())
        return handler

    return register


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)


def _build_analyzer(spark: SparkSession, args: Namespace) -> Analyzer:
    return build_training_analyzer(spark, args.word_lists, TOKENIZERS[args.tokenizer])


def _build_model_settings(args: Namespace) -> ModelSettings:
    return ModelSettings(
        FeatureSettings(
            args.max_ngram, args.min_doc_freq, args.max_terms, branches=args.branch
        ),
        ForestSettings(
            args.trees, min_splits=(args.min_split,), sample_rate=args.sample_rate
        ),
    )


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.requests, "classify_requests")


def _run_stream(
    spark: SparkSession,
    args: Namespace,
    start: Callable[..., StreamingQuery],
    *inputs: object,
) -> None:
    trigger_config = TriggerConfig(args.interval, args.files_per_batch)
    start(
        *inputs, Store(spark, args.output), args.checkpoint, trigger_config
    ).awaitTermination()


@_command("validate", "messages categories --strict")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate input CSV files without loading them."""
    report = etl.validate_files(spark, args.messages, args.categories, args.strict)
    _show(report.orderBy("passed", "dataset", "file_name"), args)


@_command("load", "messages categories store --strict --id-column")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files, overwriting the stored messages and labels."""
    store = Store(spark, args.store)
    etl.load_files(args.messages, args.categories, store, args.strict, args.id_column)


@_command("load-export", "messages categories store --strict")
def _load_export(spark: SparkSession, args: Namespace) -> None:
    """Load a Parquet export, overwriting the stored messages and labels."""
    messages = read_parquet(spark, args.messages, "raw_messages")
    categories = read_parquet(spark, args.categories, "raw_categories")
    etl.load_export(Store(spark, args.store), messages, categories, args.strict)


@_command("merge", "messages categories store --strict")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Insert CSV records whose ids are not yet in the store."""
    etl.merge_files(
        args.messages, args.categories, Store(spark, args.store), args.strict
    )


@_command("correct", "corrections store")
def _apply_corrections(spark: SparkSession, args: Namespace) -> None:
    """Apply corrections to the stored labels."""
    correction_log = read_parquet(spark, args.corrections, "label_corrections")
    corrections.apply_corrections(Store(spark, args.store), correction_log)


@_command("sql", "store statement")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Query the tables of a store or of a saved model."""
    _show(Store(spark, args.store).sql(args.statement), args)


@_command("publish", "store namespace")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the messages, labels and dictionary into the session's catalog."""
    publishing.publish(Store(spark, args.store), args.namespace)


@_command("unused", "store")
def _list_unused_files(spark: SparkSession, args: Namespace) -> None:
    """List the data files not referenced by the latest version of a store."""
    for row in Store(spark, args.store).unused_files().toLocalIterator():
        print(row.path)


@_command("evaluate", "model store messages categories output")
def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a saved model on the new examples in input CSV files."""
    store = Store(spark, args.store)
    output = Store(spark, args.output)
    output = acceptance.evaluate_delivery(
        args.model, store, args.messages, args.categories, output
    )
    _show(output.table(tables.DELIVERY_REPORT).orderBy("category_name"), args)


@_command("dashboard", "store")
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Store and print message counts per genre and the top categories."""
    charts = dashboard.refresh_charts(Store(spark, args.store)).table(tables.CHARTS)
    _show(charts.orderBy("chart", "bar_no"), args)


@_command("vocabulary", f"store {_ANALYZER_ARGS} --update")
def _vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Fit or update the vocabulary of the stored messages."""
    store = Store(spark, args.store)
    job = vocabulary.update_vocabulary if args.update else vocabulary.build_vocabulary
    job(store, store.table(tables.MESSAGES), _build_analyzer(spark, args))


@_command("train", f"store model {_MODEL_ARGS} --full-grid")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate, fit, evaluate and save the classifier."""
    store = Store(spark, args.store)
    grid = FULL_GRID if args.full_grid else None
    model = training.train(
        store,
        args.model,
        _build_analyzer(spark, args),
        grid,
        _build_model_settings(args),
    ).model
    _show(model.table("candidates"), args)
    _show(model.table("holdout_quality"), args)
    _show(model.table("holdout_report").orderBy("label"), args)
    _show(model.table("holdout_averages"), args)


@_command("promote", f"store model {_MODEL_ARGS}")
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Retrain after corrections and promote the better model."""
    store = Store(spark, args.store)
    analyzer = _build_analyzer(spark, args)
    _show(
        training.retrain_and_promote(
            store, args.model, analyzer, _build_model_settings(args)
        ),
        args,
    )


@_command("ask", "model text")
def _classify_message(spark: SparkSession, args: Namespace) -> None:
    """Classify a single message and print the prediction for each label."""
    classifier = Classifier.load(spark, args.model)
    request = create_local_df(spark, [(1, args.text)], "request_id bigint, text string")
    predictions = classifier.by_label(classifier.score(request, "text"))
    _show(predictions.select("display_name", "predicted", "score"), args)


@_command("classify", "model requests output")
def _classify(spark: SparkSession, args: Namespace) -> None:
    """Store a prediction for each request and label."""
    scoring.classify(args.model, _read_requests(spark, args), Store(spark, args.output))


@_command("triage", "model requests output")
def _triage(spark: SparkSession, args: Namespace) -> None:
    """Store the highest-scoring requests for each label."""
    queues = scoring.triage_queues(args.model, _read_requests(spark, args))
    Store(spark, args.output).commit(replace={tables.TRIAGE_QUEUES: queues})


@_command("explain", "model requests output")
def _explain(spark: SparkSession, args: Namespace) -> None:
    """Store each term's contribution to the scores of a request's predicted labels."""
    explanations = scoring.explanations(args.model, _read_requests(spark, args))
    Store(spark, args.output).commit(replace={tables.EXPLANATIONS: explanations})


@_command("backfill", "store model")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill predicted labels for unannotated messages in the store."""
    scoring.backfill_labels(Store(spark, args.store), args.model)


@_command("refresh", f"messages categories requests store model --run-id {_MODEL_ARGS}")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load, train, chart and classify in one resumable run."""
    store = refresh.full_refresh(
        args.messages,
        args.categories,
        _read_requests(spark, args),
        Store(spark, args.store),
        args.model,
        _build_analyzer(spark, args),
        args.run_id,
        _build_model_settings(args),
    )
    _show(refresh.refresh_summary(store).orderBy("label_no"), args)


@_command("plans", "")
def _list_plans(spark: SparkSession, args: Namespace) -> None:
    """List the built-in reports and experiments."""
    for name, plan in PLANS.items():
        print(f"{name:26} {plan.__doc__}")


@_command("plan", "name data --save")
def _run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report or experiment on a data folder."""
    result = PLANS[args.name](spark, args.data)
    if args.save:
        Store(spark, args.save).commit(replace={args.name: result})
    else:
        _show(result, args)


@_command("stream-load", f"messages categories {_STREAM_ARGS}")
def _stream_load(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files as they arrive."""
    _run_stream(
        spark, args, etl_stream.load_arriving_files, args.messages, args.categories
    )


@_command("stream-dashboard", f"messages categories {_STREAM_ARGS}")
def _stream_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Update genre and category counts as Parquet exports arrive."""
    _run_stream(
        spark, args, dashboard_stream.live_counts, args.messages, args.categories
    )


@_command("stream-corrections", f"corrections {_STREAM_ARGS}")
def _stream_corrections(spark: SparkSession, args: Namespace) -> None:
    """Track the latest correction for each message."""
    _run_stream(spark, args, correction_stream.follow_corrections, args.corrections)


@_command("stream-classify", f"model requests {_STREAM_ARGS}")
def _stream_classify(spark: SparkSession, args: Namespace) -> None:
    """Classify requests as they arrive."""
    _run_stream(spark, args, requests.classify_stream, args.model, args.requests)


@_command("stream-volume", f"requests {_STREAM_ARGS}")
def _stream_volume(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly request counts per genre."""
    _run_stream(spark, args, requests.request_volume, args.requests)


@_command("stream-trends", f"model requests {_STREAM_ARGS}")
def _stream_trends(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly request counts per predicted label."""
    _run_stream(spark, args, requests.label_trends, args.model, args.requests)


@_command("stream-quality", f"reviews past_models {_STREAM_ARGS}")
def _stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Update daily accuracy and F1 per model as reviews arrive."""
    models = read_parquet(spark, args.past_models, "past_models")
    _run_stream(spark, args, quality.daily_quality, args.reviews, models)
