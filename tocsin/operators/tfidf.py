"""Distributed vocabulary fitting and TF-IDF, using DataFrames to scale beyond a single machine.

A *corpus* has a key column and ``terms``. A sparse matrix has one row per stored value.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.arrays import tally
from tocsin.functions.metrics import smoothed_idf
from tocsin.functions.text import ngrams
from tocsin.operators.joins import fits_broadcast, lookup_join, salted_join
from tocsin.operators.ranking import number_rows
from tocsin.session import run_concurrently
from tocsin.sources.scratch import materialize

HASH_BUCKETS = 1 << 20


def term_counts(corpus: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``term``, counting in-row to avoid a shuffle."""
    counts = F.inline(tally(F.col("terms"))).alias("term", "term_count")
    return corpus.select(*corpus.drop("terms").columns, counts)


def ngram_counts(corpus: DataFrame, max_ngram: int) -> DataFrame:
    """Count each distinct ``gram`` per document, for lengths ``n`` from 1 to ``max_ngram``."""
    other_cols = corpus.drop("terms").columns
    ngrams_by_length = F.array(
        *[ngrams(F.col("terms"), n) for n in range(1, max_ngram + 1)]
    )
    return corpus.select(
        *other_cols, F.posexplode(ngrams_by_length).alias("index", "grams")
    ).select(
        *other_cols,
        (F.col("index") + 1).cast("long").alias("n"),
        F.inline(tally(F.col("grams"))).alias("gram", "gram_count"),
    )


def hashed_counts(corpus: DataFrame, num_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Count terms per document and hash ``bucket``, without a vocabulary or a shuffle."""
    hashed_terms = F.transform(
        "terms", lambda term: F.pmod(F.xxhash64(term), F.lit(num_buckets))
    )
    return term_counts(corpus.withColumn("terms", hashed_terms)).withColumnRenamed(
        "term", "bucket"
    )


def doc_freqs(corpus: DataFrame) -> DataFrame:
    """Count the documents that contain each ``term``."""
    return (
        corpus.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("doc_freq"))
    )


def idf_weights(corpus: DataFrame) -> DataFrame:
    """Compute the ``idf`` of each ``term``. Terms are not indexed, which avoids a sort."""
    idf = smoothed_idf(F.col("doc_freq"), corpus.count())
    return doc_freqs(corpus).select("term", idf.alias("idf"))


def index_vocabulary(frequencies: DataFrame, num_documents: int) -> DataFrame:
    """Add a zero-based ``term_index`` (in code-point order) and ``idf`` to document frequencies."""
    indexed = number_rows(frequencies, ["term"], "term_index")
    return indexed.withColumn("idf", smoothed_idf(F.col("doc_freq"), num_documents))


def fit_vocabulary(corpus: DataFrame) -> DataFrame:
    """Build a vocabulary with the index, document frequency and IDF of each term in the corpus."""
    vocabulary = index_vocabulary(doc_freqs(corpus), corpus.count())
    return vocabulary.select("term", "term_index", "doc_freq", "idf")


def extend_vocabulary(
    vocabulary: DataFrame, new_corpus: DataFrame, num_documents: int
) -> DataFrame:
    """Merge ``new_corpus`` into an existing vocabulary and recompute term indices and IDF.

    ``num_documents`` is the combined size of the old and new corpora. ``old_index`` lets
    consumers of the old vocabulary map its term indices to the new ones.
    """
    existing = vocabulary.select(
        "term", "doc_freq", F.col("term_index").alias("old_index")
    )
    merged = (
        existing.unionByName(doc_freqs(new_corpus), allowMissingColumns=True)
        .groupBy("term")
        .agg(F.max("old_index").alias("old_index"), F.sum("doc_freq").alias("doc_freq"))
    )
    extended = index_vocabulary(merged, num_documents)
    return extended.select("term", "term_index", "old_index", "doc_freq", "idf")


def prune_vocabulary(
    frequencies: DataFrame, min_doc_freq: int, max_terms: int | None
) -> DataFrame:
    """Keep the top terms by ``doc_freq``, breaking ties by term, indexed in code-point order."""
    pruned = frequencies.where(F.col("doc_freq") >= min_doc_freq)
    if max_terms is not None:
        pruned = pruned.orderBy(F.desc("doc_freq"), "term").limit(max_terms)
    return number_rows(pruned, ["term"], "term_index").select(
        "term", "term_index", "doc_freq"
    )


def index_counts(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join term counts to ``vocabulary``, dropping out-of-vocabulary terms."""
    return lookup_join(term_counts(corpus), vocabulary, ["term"])


def vectorize(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return :func:`index_counts` rows with a TF-IDF ``weight``, L2-normalized per document."""
    key_cols = corpus.drop("terms").columns
    tf_idf = F.col("term_count") * F.col("idf")
    # Sum in term order so that documents with the same terms get bitwise-identical weights.
    doc_window = (
        Window.partitionBy(*key_cols)
        .orderBy("term")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    if fits_broadcast(vocabulary):
        # Repartition for the window first: shuffling documents is much cheaper than exploded terms.
        counts = term_counts(corpus.repartition(*key_cols)).join(
            F.broadcast(vocabulary), "term"
        )
    else:
        counts = salted_join(term_counts(corpus), vocabulary, ["term"], "inner")
    return counts.withColumn(
        "weight", tf_idf / F.sqrt(F.sum(tf_idf * tf_idf).over(doc_window))
    )


def tfidf(corpus: DataFrame) -> DataFrame:
    """Compute TF-IDF weights for a corpus using its own document frequencies."""
    corpus = materialize(corpus)
    return vectorize(corpus, materialize(idf_weights(corpus))).drop("idf")


def feature_union(corpus: DataFrame, branches: Mapping[str, Column]) -> DataFrame:
    """Concatenate independently normalized TF-IDF vectors, offsetting each branch's indices.

    ``branches`` maps each branch name to the expression that produces a document's terms.
    """
    corpus = materialize(corpus)
    key_cols = corpus.drop("terms").columns
    corpora = [corpus.withColumn("terms", terms) for terms in branches.values()]
    vocabularies = run_concurrently(
        corpus.sparkSession, [partial(fit_vocabulary, df) for df in corpora]
    )
    matrices, index_offset = [], 0
    for name, branch_corpus, vocabulary in zip(branches, corpora, vocabularies):
        matrices.append(
            vectorize(branch_corpus, vocabulary.drop("doc_freq")).select(
                *key_cols,
                (F.col("term_index") + index_offset).alias("feature_index"),
                F.lit(name).alias("branch"),
                F.col("term").alias("feature"),
                "weight",
            )
        )
        index_offset += vocabulary.count()
    return reduce(DataFrame.union, matrices)
