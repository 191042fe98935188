"""Build analyzers from word lists: ``stop_words``, ``lexicon`` and ``irregular_forms``."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tocsin.functions.text import Tokenizer, word_tokens
from tocsin.operators.analyzer import Analyzer, noun_lemmas, stop_list
from tocsin.session import create_local_df
from tocsin.sources.inputs import read_input


def read_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping from tokens to noun lemmas, built from the word lists in ``folder``."""
    lexicon = read_input(spark, folder, "lexicon")
    return noun_lemmas(lexicon, read_input(spark, folder, "irregular_forms"))


def build_training_analyzer(
    spark: SparkSession, folder: str | None = None, tokenizer: Tokenizer = word_tokens
) -> Analyzer:
    """Build the training analyzer from the word lists in ``folder``.

    If ``folder`` is None, use Spark's English stop words and skip lemmatization.
    """
    if folder is None:
        stop_word_rows = [
            (word, None)
            for word in set(StopWordsRemover.loadDefaultStopWords("english"))
        ]
        return Analyzer(
            create_local_df(spark, stop_word_rows, "token string, term string"),
            tokenizer,
        )
    stop_words = stop_list(read_input(spark, folder, "stop_words"))
    return Analyzer.for_training(read_lemmas(spark, folder), stop_words, tokenizer)
