"""Text analysis: lowercasing, tokenization, stop word removal and noun lemmatization."""

from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.arrays import nested_literal
from tocsin.functions.sentences import treebank_tokens
from tocsin.functions.text import (
    Tokenizer,
    clean_token,
    lower_case,
    social_tokens,
    word_tokens,
)
from tocsin.operators.joins import ArrayLookup
from tocsin.session import spread

TOKENIZERS = {
    func.__name__: func for func in (word_tokens, treebank_tokens, social_tokens)
}

# English plural suffixes mapped to their singular forms, as in WordNet's morphology.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}


def noun_lemmas(lexicon: DataFrame, irregular_forms: DataFrame) -> DataFrame:
    """Build a lookup table of every ``token`` that differs from its ``lemma``.

    A lemma is the shortest known noun among the token itself and its irregular bases or, if it has
    none, its singular forms. Applying the suffix rules in reverse to the lexicon precomputes all
    such tokens, so lemmatization is one lookup per token and never depends on the corpus.
    """
    is_noun = F.col("word_class") == "noun"
    token = F.col("token")
    lemma = F.col("lemma")
    is_irregular = F.col("is_irregular")
    nouns = lexicon.where(is_noun).select(F.col("word").alias("lemma"))
    irregular = (
        irregular_forms.where(is_noun)
        .join(nouns, F.col("base_word") == lemma, "left")
        .select(
            F.col("inflected").alias("token"), lemma, F.lit(True).alias("is_irregular")
        )
    )
    suffixes = F.explode(
        nested_literal({"": ""} | PLURAL_ENDINGS, "map<string, string>")
    )
    stem = F.left(lemma, F.length(lemma) - F.length("singular"))
    regular = (
        nouns.select(lemma, suffixes.alias("plural", "singular"))
        .where(lemma.endswith(F.col("singular")))
        .select(
            F.concat(stem, "plural").alias("token"),
            lemma,
            F.lit(False).alias("is_irregular"),
        )
    )
    sort_key = F.when(
        lemma.isNotNull(), F.struct(F.length(lemma), lemma != token, lemma)
    )
    irregular_lemma = F.min_by(lemma, F.when(is_irregular | (lemma == token), sort_key))
    best_lemma = F.when(F.bool_or(is_irregular), irregular_lemma).otherwise(
        F.min_by(lemma, sort_key)
    )
    return (
        regular.union(irregular)
        .groupBy(token)
        .agg(best_lemma.alias("lemma"))
        .where(token != lemma)
    )


def stop_list(stop_words: DataFrame, language: str = "english") -> DataFrame:
    """Return the distinct stop words for ``language`` in a ``token`` column."""
    words = stop_words.where(F.col("lang") == language)
    return words.select(F.col("word").alias("token")).distinct()


class Analyzer:
    """Convert text to terms using a tokenizer and an optional ``rewrites`` lookup table.

    The table maps each ``token`` to a ``term``; a null term drops the token. Tokens that are not
    in the table pass through unchanged.
    """

    def __init__(
        self, rewrites: DataFrame | None = None, tokenizer: Tokenizer = word_tokens
    ):
        self.rewrites = rewrites
        self.tokenizer = tokenizer

    @classmethod
    def for_training(
        cls,
        lemmas: DataFrame,
        stop_words: DataFrame,
        tokenizer: Tokenizer = word_tokens,
    ) -> Self:
        """Build an analyzer that drops stop words, then lemmatizes; stop word lemmas are kept."""
        joined_df = lemmas.join(
            stop_words.withColumn("is_stop", F.lit(True)), "token", "full"
        )
        term = F.when(F.col("is_stop").isNull(), F.col("lemma"))
        return cls(joined_df.select("token", term.alias("term")), tokenizer)

    @classmethod
    def for_serving(cls, lemmas: DataFrame, tokenizer: Tokenizer = word_tokens) -> Self:
        """Build an analyzer that lemmatizes without dropping any tokens."""
        return cls(
            lemmas.select("token", clean_token(F.col("lemma")).alias("term")), tokenizer
        )

    def analyze(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace ``text_col`` with a ``terms`` column; null text produces no terms."""
        return self.rewrite(self.tokenize(df, text_col), "terms")

    def tokenize(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace ``text_col`` with raw tokens in ``terms`` (first step of :meth:`analyze`)."""
        tokens = self.tokenizer(lower_case(df[text_col])).alias("terms")
        return spread(df).select(*df.drop(text_col).columns, tokens)

    def rewrite(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Map the array column ``tokens_col`` to terms (second step of :meth:`analyze`)."""
        if self.rewrites is None:
            return df

        def resolve_term(token: Column, lookup_value: Column) -> Column:
            return F.coalesce(lookup_value, F.struct(token.alias("term")))["term"]

        return self._lookup.rewrite(df, tokens_col, resolve_term)

    @cached_property
    def _lookup(self) -> ArrayLookup:
        return ArrayLookup(
            self.rewrites.select(
                F.col("token").alias("key"), F.struct("term").alias("value")
            )
        )
