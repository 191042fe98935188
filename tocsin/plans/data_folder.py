"""Access to the input tables in a data folder and the base DataFrames shared by most plans."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tocsin.jobs import tables
from tocsin.jobs.scoring import deduplicate_requests
from tocsin.jobs.vocabulary import message_corpus
from tocsin.ml.classifier import Classifier
from tocsin.ml.training_set import TrainingSet
from tocsin.operators.analyzer import Analyzer
from tocsin.operators.cleaning import (
    clean_messages,
    measured_messages,
    normalize_categories,
)
from tocsin.sources.inputs import read_input
from tocsin.sources.scratch import (
    consume_with_cleanup,
    freed_shuffles,
    new_scratch_path,
    scratch_scope,
)
from tocsin.sources.store import Store
from tocsin.sources.word_lists import read_lemmas, build_training_analyzer


def scratch_store(spark: SparkSession) -> Store:
    """Create an empty temporary store that lasts until the application ends."""
    return Store(spark, new_scratch_path(spark, "store"))


def run_stream_to_completion(
    spark: SparkSession, start_query: Callable[[Store, str], StreamingQuery]
) -> Store:
    """Stream all available input into a scratch store and return that store."""
    output_store = scratch_store(spark)
    start_query(output_store, new_scratch_path(spark, "checkpoint")).awaitTermination()
    return output_store.latest()


class DataFolder:
    """A directory containing the input tables defined in :mod:`tocsin.sources.inputs`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, table_name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.path, table_name)

    def export(self) -> tuple[DataFrame, DataFrame]:
        """Return the raw message records and the raw label records."""
        return self.read("raw_messages"), self.read("raw_categories")

    @cached_property
    def messages(self) -> DataFrame:
        """The cleaned messages from the export, as they would be stored."""
        return clean_messages(self.read("raw_messages"))

    @cached_property
    def measured_messages(self) -> DataFrame:
        """The cleaned messages with text replaced by its length, for plans that only need counts."""
        return measured_messages(self.read("raw_messages"))

    @cached_property
    def categories(self) -> DataFrame:
        """The normalized labels from the export, as they would be stored."""
        return normalize_categories(self.read("raw_categories"))

    @cached_property
    def lemmas(self) -> DataFrame:
        """The noun lemma lookup from the folder's word lists, excluding unchanged tokens."""
        return read_lemmas(self.spark, self.path)

    @cached_property
    def analyzer(self) -> Analyzer:
        """The training analyzer built from the folder's word lists."""
        return build_training_analyzer(self.spark, self.path)

    def corpus(self, *extra_cols: str, analyzer: Analyzer | None = None) -> DataFrame:
        """Build the message corpus with ``analyzer``, defaulting to the training analyzer."""
        return message_corpus(self.messages, analyzer or self.analyzer, *extra_cols)

    def requests(self, *extra_cols: str) -> DataFrame:
        """Return deduplicated requests with ``request_id``, ``extra_cols`` and ``query_text``."""
        return deduplicate_requests(
            self.read("classify_requests"), *extra_cols, "query_text"
        )

    def training_set(self) -> TrainingSet:
        """Build the training set of analyzed examples."""
        return TrainingSet.build(self.messages, self.categories, self.analyzer)

    def stored(self) -> Store:
        """Write the ``messages`` and ``categories`` tables to a scratch store and return it."""
        dfs_by_table = {
            tables.MESSAGES: self.messages,
            tables.CATEGORIES: self.categories,
        }
        with freed_shuffles(self.spark):
            return scratch_store(self.spark).commit(replace=dfs_by_table)

    def saved_model(self) -> str:
        """Fit and save the same model as the training job, without reports, and return its path."""
        path = new_scratch_path(self.spark, "model")

        def build_train_split() -> TrainingSet:
            return consume_with_cleanup(
                self.spark, self.training_set, TrainingSet.split
            )[0]

        with scratch_scope(self.spark):
            # Saving copies the forest, so release the training examples first to free up space.
            return (
                consume_with_cleanup(self.spark, build_train_split, Classifier.fit)
                .save(path)
                .path
            )
