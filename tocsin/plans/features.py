"""Plans that build vocabularies and sparse feature matrices from the stored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.text import ngrams, ngrams_up_to, social_tokens
from tocsin.jobs import vocabulary
from tocsin.operators import term_reports, tfidf
from tocsin.operators.analyzer import Analyzer
from tocsin.operators.labels import training_examples
from tocsin.plans.data_folder import DataFolder, scratch_store
from tocsin.sources.scratch import materialize

PRUNED_MIN_DOC_FREQ = 2
PRUNED_SIZE = 5_000


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the sorted vocabulary with its IDF weights; return the saved table."""
    data = DataFolder(spark, data_dir)
    store = vocabulary.build_vocabulary(
        scratch_store(spark), data.messages, data.analyzer
    )
    return store.table(vocabulary.VOCABULARY)


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's inverse document frequency, skipping the sort needed for indexing."""
    return tfidf.idf_weights(DataFolder(spark, data_dir).corpus())


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse matrix of raw term counts by message and vocabulary index."""
    corpus = materialize(DataFolder(spark, data_dir).corpus())
    term_indices = tfidf.fit_vocabulary(corpus).select("term", "term_index")
    return tfidf.index_counts(corpus, term_indices).select(
        "id", "term_index", "term_count"
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse matrix of raw term counts by message and hash bucket."""
    return tfidf.hashed_counts(DataFolder(spark, data_dir).corpus())


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each message."""
    return tfidf.tfidf(DataFolder(spark, data_dir).corpus()).select(
        "id", "term", "weight"
    )


def custom_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF with a custom tokenizer that preserves hashtags and mentions."""
    corpus = DataFolder(spark, data_dir).corpus(
        analyzer=Analyzer(tokenizer=social_tokens)
    )
    return tfidf.tfidf(corpus).select("id", "term", "term_count", "weight")


def vectorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for request texts using the saved message vocabulary."""
    data = DataFolder(spark, data_dir)
    store = vocabulary.build_vocabulary(
        scratch_store(spark), data.messages, data.analyzer
    )
    documents = data.analyzer.analyze(data.requests(), "query_text")
    weights = tfidf.vectorize(
        documents, store.table(vocabulary.VOCABULARY).drop("doc_freq")
    )
    return weights.select("request_id", "term_index", "term", "weight")


def feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate unigram and bigram TF-IDF features into one sparse vector per message."""
    branches = {"terms": F.col("terms"), "pairs": ngrams(F.col("terms"), 2)}
    return tfidf.feature_union(DataFolder(spark, data_dir).corpus(), branches)


def prune_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5,000 unigrams and bigrams by document frequency, which must be at least 2."""
    corpus = DataFolder(spark, data_dir).corpus()
    frequencies = tfidf.doc_freqs(
        corpus.withColumn("terms", ngrams_up_to(F.col("terms"), 2))
    )
    pruned = tfidf.prune_vocabulary(frequencies, PRUNED_MIN_DOC_FREQ, PRUNED_SIZE)
    return pruned.withColumnsRenamed({"term": "gram", "term_index": "gram_index"})


def label_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 terms most strongly associated with each label by chi-square score."""
    data = DataFolder(spark, data_dir)
    examples = training_examples(data.messages.select("id", "message"), data.categories)
    return term_reports.top_terms_by_chi_square(
        data.analyzer.analyze(examples, "message")
    )
