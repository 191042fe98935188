"""Plans for each text analysis step on stored messages and classification requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.sentences import sentence_tokens, split_sentences
from tocsin.functions.text import clean_token, lower_case, word_tokens
from tocsin.operators import sketches, term_reports, tfidf
from tocsin.operators.analyzer import Analyzer, stop_list
from tocsin.plans.data_folder import DataFolder
from tocsin.session import spread
from tocsin.sources.scratch import materialize

MIN_BIGRAM_SUPPORT = 0.001
LENGTH_PERCENTILES = (50, 90, 99)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).messages.select("id", "message").dropna()


def _format_terms(documents: DataFrame, name: str) -> DataFrame:
    """Replace the ``terms`` array with its length and a space-separated string."""
    return documents.select(
        *documents.drop("terms").columns,
        F.size("terms").cast("long").alias(f"n_{name}"),
        F.array_join("terms", " ").alias(name),
    )


def _build_vocabulary(data: DataFolder) -> DataFrame:
    return materialize(tfidf.doc_freqs(data.corpus()).select("term"))


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each message using Unicode case rules."""
    return _read_texts(spark, data_dir).withColumn(
        "message", lower_case(F.col("message"))
    )


def word_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each message into words, contractions, numbers and punctuation."""
    return _format_terms(
        DataFolder(spark, data_dir).corpus(analyzer=Analyzer()), "tokens"
    )


def sentence_aware_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message into sentences, numbered from 1, and apply Treebank-style tokenization."""
    sentences = F.posexplode(split_sentences(lower_case(F.col("message"))))
    tokenized = (
        spread(_read_texts(spark, data_dir))
        .select("id", sentences.alias("index", "sentence"))
        .select(
            "id",
            (F.col("index") + 1).cast("long").alias("sentence_no"),
            sentence_tokens(F.col("sentence")).alias("terms"),
        )
    )
    return _format_terms(tokenized, "tokens")


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw token in the messages with its normalized form and count."""
    return (
        _read_texts(spark, data_dir)
        .select(F.explode(word_tokens(F.col("message"))).alias("spelling"))
        .groupBy("spelling")
        .agg(F.count("*").alias("occurrences"))
        .select(
            "spelling", clean_token(F.col("spelling")).alias("token"), "occurrences"
        )
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each message, preserving token order and duplicates."""
    data = DataFolder(spark, data_dir)
    stop_words = stop_list(data.read("stop_words")).withColumn(
        "term", F.lit(None).cast("string")
    )
    return _format_terms(data.corpus(analyzer=Analyzer(stop_words)), "tokens")


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token in the messages with its noun lemma and count."""
    return (
        _read_texts(spark, data_dir)
        .select(F.explode(word_tokens(lower_case(F.col("message")))).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
        .join(DataFolder(spark, data_dir).lemmas, "token", "left")
        .select("token", F.coalesce("lemma", "token").alias("lemma"), "occurrences")
    )


def analyze_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's terms with the training analyzer, which drops stop words and lemmatizes."""
    return _format_terms(DataFolder(spark, data_dir).corpus(), "terms")


def analyze_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's terms with the serving analyzer, which keeps stop words."""
    data = DataFolder(spark, data_dir)
    analyzer = Analyzer.for_serving(data.lemmas)
    return _format_terms(analyzer.analyze(data.requests(), "query_text"), "terms")


def analyzer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training/serving skew: request features that change if stop words are not removed."""
    data = DataFolder(spark, data_dir)
    serving_analyzer = Analyzer.for_serving(data.lemmas)
    return term_reports.compare_analyzers(
        data.requests(),
        "query_text",
        data.analyzer,
        serving_analyzer,
        _build_vocabulary(data),
    )


def ngram_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each message."""
    return tfidf.ngram_counts(DataFolder(spark, data_dir).corpus(), max_ngram=2)


def unknown_term_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-vocabulary rate and most frequent unknown term in each day's requests."""
    data = DataFolder(spark, data_dir)
    requests = data.requests("received_at").select(
        "request_id",
        F.col("received_at").cast("date").alias("received_on"),
        "query_text",
    )
    documents = data.analyzer.analyze(requests, "query_text")
    return term_reports.unknown_term_rates(
        documents, _build_vocabulary(data), key="request_id", period="received_on"
    ).withColumnRenamed("documents", "requests")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unigram and bigram counts per genre; a null genre marks the corpus total."""
    return sketches.vocabulary_sizes(
        DataFolder(spark, data_dir).corpus("genre"), "genre"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which bigrams account for at least 0.1% of all bigrams in the requests."""
    data = DataFolder(spark, data_dir)
    documents = data.analyzer.analyze(data.requests(), "query_text")
    frequent_bigrams = sketches.frequent_ngrams(documents, 2, MIN_BIGRAM_SUPPORT)
    return frequent_bigrams.withColumnRenamed("total", "total_pairs")


def approx_message_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of message length per genre."""
    messages = DataFolder(spark, data_dir).measured_messages
    return sketches.length_percentiles(messages, F.col("message"), LENGTH_PERCENTILES)
