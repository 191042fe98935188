"""Tokenizers and other text expressions.

A tokenizer is any function from a lower-cased string column to an ``array<string>`` column.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.functions.arrays import let

Tokenizer = Callable[[Column], Column]

# All characters that Python's ``str.strip`` removes; Spark's ``trim`` only removes ASCII spaces.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Fast path that skips the slow Unicode classes for most English words; results are unchanged.
PLAIN_WORD = "[a-z]++(?= )"

# Quantifiers are possessive because Java otherwise uses a stack frame for each part of a long word.
WORD_TOKEN = "|".join(
    [
        PLAIN_WORD,
        "n't",
        rf"{WORD_CHARACTER}++(?:[-./]{WORD_CHARACTER}++|[,:]\p{{N}}++)*+",
        rf"'(?:s|m|d|ll|re|ve)(?!{WORD_CHARACTER})",
        r"\.\.\.",
        "--",
        f"[^{WHITE_SPACE}]",
    ]
)
SOCIAL_TOKEN = r"[\p{L}\p{N}_#@]++"


def is_blank(text: Column) -> Column:
    """Return true for empty or whitespace-only text. Null is treated as missing, not blank."""
    return text.isNotNull() & ~text.rlike(f"[^{WHITE_SPACE}]")


def lower_case(text: Column) -> Column:
    """Lowercase text for tokenization, replacing null with an empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def clean_token(token: Column) -> Column:
    """Lowercase a token and strip leading and trailing whitespace."""
    whitespace = f"[{WHITE_SPACE}]"
    return F.lower(
        F.regexp_replace(
            token, rf"\A{whitespace}++|(?<!{whitespace}){whitespace}++\z", ""
        )
    )


def word_tokens(text: Column) -> Column:
    """Split into words, contractions, numbers and punctuation: ``don't, 3.5`` -> ``do n't , 3.5``."""
    return F.regexp_extract_all(
        F.replace(text, F.lit("n't"), F.lit(" n't")), F.lit(WORD_TOKEN), 0
    )


def social_tokens(text: Column) -> Column:
    """Extract words only, keeping hashtags and mentions intact."""
    return F.regexp_extract_all(text, F.lit(SOCIAL_TOKEN), 0)


def ngrams(terms: Column, n: int) -> Column:
    """Return every sequence of ``n`` consecutive terms, joined by single spaces."""
    if n < 1:
        raise ValueError(f"an n-gram has at least one term, not {n}")
    if n == 1:
        return terms

    def build_ngrams(tokens: Column) -> Column:
        def build_ngram(first: Column, index: Column) -> Column:
            rest = [
                part
                for k in range(1, n)
                for part in (F.lit(" "), F.get(tokens, index + k))
            ]
            return F.concat(first, *rest)

        return F.transform(
            F.slice(tokens, 1, F.greatest(F.size(tokens) - (n - 1), F.lit(0))),
            build_ngram,
        )

    return let(terms, build_ngrams)


def ngrams_up_to(terms: Column, max_ngram: int, min_ngram: int = 1) -> Column:
    """Return the n-grams of every length from ``min_ngram`` to ``max_ngram``, shortest first."""
    return F.concat(*[ngrams(terms, n) for n in range(min_ngram, max_ngram + 1)])
