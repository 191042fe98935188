"""The analyzed examples used as input to every model fit and experiment."""

from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import cached_property
from threading import Semaphore
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.operators.analyzer import Analyzer
from tocsin.operators.labels import collect_label_names, labelled_messages
from tocsin.operators.sampling import DEFAULT_SEED, with_test_flag, shuffle
from tocsin.sources.scratch import freed_shuffles, materialize

# Above this many terms per core, two concurrent fits saturate the cores; more only add disk usage.
LARGE_TERMS_PER_CORE = 1_000_000
_LARGE_FIT_SEMAPHORE = Semaphore(2)
# Terms take about five times their stored size in a shuffle, so a large set is sorted in passes.
LARGE_SORT_PASSES = 4


@dataclass(frozen=True)
class TrainingSet:
    """Labelled messages, preprocessed for training.

    Attributes:
        examples: ``id``, ``labels`` and ``terms`` of each message, plus its other columns.
        labels: all label names, in lexicographic order.
        analyzer: the analyzer that produced the terms; models fitted on this set reuse it.
    """

    examples: DataFrame
    labels: list[str]
    analyzer: Analyzer

    @classmethod
    def build(
        cls, messages: DataFrame, categories: DataFrame, analyzer: Analyzer
    ) -> Self:
        """Build a training set from the ``messages`` and ``categories`` tables."""
        texts = messages.select("id", "genre", "message")
        return cls.of(labelled_messages(texts, categories), analyzer)

    @classmethod
    def of(cls, labelled_df: DataFrame, analyzer: Analyzer) -> Self:
        """Analyze rows of ``id``, ``message`` and ``labels`` once, for reuse across models.

        Labels that occur only on messages with null text are still included in ``labels``.
        """
        flagged_df = labelled_df.withColumn("has_text", F.col("message").isNotNull())
        with freed_shuffles(labelled_df.sparkSession):
            analyzed_df = materialize(analyzer.analyze(flagged_df, "message"))
        label_names = analyzed_df.select(
            F.explode("labels").alias("category_name")
        ).distinct()
        return cls(
            analyzed_df.where("has_text").drop("has_text"),
            collect_label_names(label_names),
            analyzer,
        )

    @cached_property
    def size(self) -> int:
        """The number of examples."""
        return self.examples.count()

    def turn(self) -> AbstractContextManager:
        """Return a guard limiting concurrent large models; hold it from fit until release."""
        return _LARGE_FIT_SEMAPHORE if self._is_large else nullcontext()

    def where(self, condition: Column) -> Self:
        """Filter the examples by ``condition``, keeping the same labels and analyzer."""
        return replace(self, examples=self.examples.where(condition))

    def without(self, other: Self) -> Self:
        """Exclude the examples whose id appears in ``other``."""
        return replace(
            self, examples=self.examples.join(other.examples, "id", "left_anti")
        )

    def shuffled(self, seed: int = DEFAULT_SEED) -> Self:
        """Add the random ``place`` column used to assign folds and nested samples."""
        return replace(self, examples=shuffle(self.examples, seed, self._sort_passes))

    def split(self, seed: int = DEFAULT_SEED) -> tuple[Self, Self]:
        """Return an 80/20 train/test split, with both sets shuffled."""
        flagged_df = with_test_flag(self.examples, seed, passes=self._sort_passes)
        is_test = F.col("is_test")
        train, test = (
            flagged_df.where(condition).drop("is_test")
            for condition in (~is_test, is_test)
        )
        return replace(self, examples=train), replace(self, examples=test)

    @cached_property
    def _is_large(self) -> bool:
        n_cores = self.examples.sparkSession.sparkContext.defaultParallelism
        n_terms = self.examples.agg(F.sum(F.size("terms"))).first()[0] or 0
        return n_terms > LARGE_TERMS_PER_CORE * n_cores

    @property
    def _sort_passes(self) -> int:
        return LARGE_SORT_PASSES if self._is_large else 1
