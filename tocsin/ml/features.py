"""Sparse, quantized TF-IDF feature vectors for the random forest."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.arrays import let, tally
from tocsin.functions.metrics import smoothed_idf
from tocsin.functions.text import ngrams_up_to
from tocsin.operators.joins import ArrayLookup
from tocsin.operators.ranking import running_totals
from tocsin.operators.tfidf import doc_freqs, prune_vocabulary
from tocsin.sources.scratch import freed_shuffles, materialize_with_cleanup

MAX_QUANTIZATION_LEVELS = 32_767

_VECTOR_TYPE = "struct<terms: array<int>, levels: array<smallint>>"


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for vocabulary selection and TF-IDF weight quantization.

    Rare terms tend to displace informative ones during random feature sampling, so dropping them
    makes the forest both more accurate and smaller.

    Attributes:
        max_ngram: maximum n-gram length: 1 for unigrams, 2 to add bigrams, and so on.
        min_doc_freq: minimum number of documents that must contain a term.
        max_terms: number of terms to keep, by highest document frequency; ``None`` keeps all.
        levels: number of uniform quantization levels for weights between 0 and 1.
        branches: ``(min_n, max_n)`` n-gram range of each feature branch; overrides ``max_ngram``.
            Each branch has its own vocabulary and is L2-normalized independently.
    """

    max_ngram: int = 1
    min_doc_freq: int = 2
    max_terms: int | None = None
    levels: int = MAX_QUANTIZATION_LEVELS
    branches: Sequence[tuple[int, int]] = ()

    def __post_init__(self) -> None:
        if not 1 <= self.levels <= MAX_QUANTIZATION_LEVELS:
            raise ValueError(f"levels must be from 1 to {MAX_QUANTIZATION_LEVELS}")
        if not all(1 <= min_n <= max_n for min_n, max_n in self.ngram_ranges):
            raise ValueError("n-gram ranges must ascend and start at 1 or more")

    @property
    def ngram_ranges(self) -> Sequence[tuple[int, int]]:
        """The ``(min_n, max_n)`` n-gram range of each feature branch."""
        return self.branches or [(1, self.max_ngram)]


ALL_TERMS = FeatureSettings(min_doc_freq=1)


@dataclass
class Vectorizer:
    """Fitted TF-IDF vectorizer; ``vocabulary`` has ``term``, ``term_index``, ``idf``, ``branch``."""

    settings: FeatureSettings
    vocabulary: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, settings: FeatureSettings) -> Self:
        """Learn the vocabulary and IDF weights from the ``terms`` column."""
        idf = smoothed_idf(F.col("doc_freq"), documents.count()).alias("idf")
        vocabs = []
        for branch, ngrams in enumerate(_branch_ngrams(settings)):
            frequencies = doc_freqs(documents.withColumn("terms", ngrams))
            with freed_shuffles(documents.sparkSession):
                pruned = prune_vocabulary(
                    frequencies, settings.min_doc_freq, settings.max_terms
                )
            index = (F.col("term_index") + sum(vocab.count() for vocab in vocabs)).cast(
                "int"
            )
            indexed = pruned.select("term", index.alias("term_index"), idf)
            vocabs.append(indexed.withColumn("branch", F.lit(branch)))
        return cls(settings, reduce(DataFrame.union, vocabs))

    @classmethod
    def fit_each(
        cls, documents: DataFrame, subsets: Sequence[Column], settings: FeatureSettings
    ) -> list[Self]:
        """Fit one vectorizer per subset, equivalent to :meth:`fit` but counting terms only once.

        A single table holds each term's document frequency in every subset. Term indices come from
        a running count of each subset's retained terms, so all vocabularies also share one sort.
        """
        if settings.max_terms is not None:
            return [cls.fit(documents.where(subset), settings) for subset in subsets]
        sizes = documents.agg(*map(F.count_if, subsets)).first()
        freq_cols = [f"doc_freq_{i}" for i in range(len(subsets))]
        filters = {
            f"kept_{col}": F.col(col) >= max(settings.min_doc_freq, 1)
            for col in freq_cols
        }
        branches = F.posexplode(
            F.array(*map(F.array_distinct, _branch_ngrams(settings)))
        )
        counts = (
            documents.withColumns(dict(zip(freq_cols, subsets)))
            .select(*freq_cols, branches.alias("branch", "grams"))
            .withColumn("term", F.explode("grams"))
            .groupBy("branch", "term")
            .agg(*[F.count_if(col).alias(col) for col in freq_cols])
            .where(F.array_contains(F.array(*filters.values()), True))
        )
        flags = {name: condition.cast("int") for name, condition in filters.items()}
        with freed_shuffles(documents.sparkSession):
            term_stats = materialize_with_cleanup(
                documents.sparkSession,
                lambda: running_totals(counts, [], ["branch", "term"], flags),
            )

        def build_vocabulary(freq_col: str, rank_col: str, n_docs: int) -> DataFrame:
            index = (F.col(rank_col) - 1).cast("int").alias("term_index")
            idf = smoothed_idf(F.col(freq_col), n_docs).alias("idf")
            return term_stats.where(filters[rank_col]).select(
                "term", index, idf, "branch"
            )

        return [
            cls(settings, build_vocabulary(*args))
            for args in zip(freq_cols, filters, sizes)
        ]

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with sorted indices and add the quantized TF-IDF weights as ``levels``.

        Out-of-vocabulary terms are ignored.
        """
        documents, branch_cols = self._with_vectors(documents)
        concatenated = {
            field: F.concat(*[F.col(name)[field] for name in branch_cols])
            for field in ("terms", "levels")
        }
        return documents.withColumns(concatenated).drop(*branch_cols)

    def coverage(self, documents: DataFrame) -> DataFrame:
        """Add ``known``, the number of distinct in-vocabulary n-grams for each feature branch."""
        documents, branch_cols = self._with_vectors(documents)
        counts = F.array(*[F.size(f"{name}.terms") for name in branch_cols]).cast(
            "array<bigint>"
        )
        return documents.withColumn("known", counts).drop(*branch_cols)

    def name_grams(self, documents: DataFrame) -> DataFrame:
        """Add ``known_grams``, sorted by term index, and out-of-vocabulary ``unknown_grams``."""

        def attach_index(ngram: Column, entry: Column) -> Column:
            return F.when(
                entry.isNotNull(), F.struct(entry["term_index"], ngram.alias("gram"))
            )

        branch_ngrams = [
            F.array_distinct(ngrams) for ngrams in _branch_ngrams(self.settings)
        ]
        branch_cols = [f"_branch_{i}" for i in range(len(branch_ngrams))]
        for name, ngrams, lookup in zip(branch_cols, branch_ngrams, self._lookups):
            documents = lookup.rewrite(
                documents.withColumn(name, ngrams), name, attach_index
            )
        return (
            documents.withColumn(
                "known_grams", F.sort_array(F.concat(*branch_cols))["gram"]
            )
            .withColumn(
                "unknown_grams", F.array_except(F.concat(*branch_ngrams), "known_grams")
            )
            .drop(*branch_cols)
        )

    def _with_vectors(self, documents: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add a column per branch with the ``terms`` and ``levels`` of its in-vocabulary n-grams."""

        def to_tfidf_entry(term_count: Column) -> Column:
            tfidf = term_count["occurrences"] * term_count["item"]["idf"]
            return F.struct(
                term_count["item"]["term_index"].alias("index"), tfidf.alias("value")
            )

        branch_cols = [f"_branch_{i}" for i in range(len(self._lookups))]
        for name, ngrams, lookup in zip(
            branch_cols, _branch_ngrams(self.settings), self._lookups
        ):
            if lookup.is_broadcast:
                # Spark cannot plan a Python UDF whose argument contains nested lambdas. The
                # optimizer would inline a plain column, so explode a single-element array instead.
                documents = documents.withColumn(name, F.explode(F.array(ngrams)))
                vector = lookup.search(
                    name, _make_tfidf_weighter(self.settings.levels), _VECTOR_TYPE
                )
            else:
                documents = documents.withColumn(name, ngrams)
                matched = lookup.rewrite(documents, name, lambda _, entry: entry)
                documents = matched.withColumn(
                    name, F.transform(tally(F.col(name)), to_tfidf_entry)
                )
                vector = F.struct(
                    F.col(name)["index"], self._levels(F.col(name)["value"])
                )
            documents = documents.withColumn(name, vector.cast(_VECTOR_TYPE))
        return documents, branch_cols

    def _levels(self, values: Column) -> Column:
        scale = F.lit(self.settings.levels)
        l2_norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))
        return let(
            l2_norm,
            lambda norm: F.transform(
                values, lambda x: F.least(F.ceil(x / norm * scale), scale)
            ),
        )

    @cached_property
    def _lookups(self) -> list[ArrayLookup]:
        entries = F.col("term").alias("key"), F.struct("term_index", "idf").alias(
            "value"
        )
        return [
            ArrayLookup(
                self.vocabulary.where(F.col("branch") == branch).select(*entries)
            )
            for branch in range(len(self.settings.ngram_ranges))
        ]


def _make_tfidf_weighter(n_levels: int) -> Callable[[pa.ListArray], pa.Array]:
    """Return a function that converts lists of vocabulary entries to quantized TF-IDF vectors.

    The result is bit-identical to the Spark SQL implementation. Broadcast vocabulary lookups
    already run on Arrow batches, where computing the weights is much cheaper.
    """

    def compute_tfidf(entries: pa.ListArray) -> pa.Array:
        in_vocab = entries.values.is_valid()
        row = (
            entries.value_parent_indices().filter(in_vocab).to_numpy().astype(np.int64)
        )
        index, idf = (
            field.to_numpy() for field in entries.values.filter(in_vocab).flatten()
        )
        _, first_idx, tf = np.unique(
            row << 32 | index, return_index=True, return_counts=True
        )
        row, tfidf = row[first_idx], tf * idf[first_idx]
        norm = np.sqrt(np.bincount(row, tfidf * tfidf))[row]
        levels = np.minimum(np.ceil(tfidf / norm * n_levels), n_levels).astype(np.int16)
        offsets = row.searchsorted(np.arange(len(entries) + 1))
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (index[first_idx], levels)
        ]
        return pa.StructArray.from_arrays(lists, ["terms", "levels"])

    return compute_tfidf


def _branch_ngrams(settings: FeatureSettings) -> list[Column]:
    return [
        ngrams_up_to(F.col("terms"), max_n, min_n)
        for min_n, max_n in settings.ngram_ranges
    ]
