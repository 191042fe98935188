"""A sentence-aware tokenizer that follows the Penn Treebank conventions for English.

A period is a token only at the end of a sentence, double quotes become opening and closing quote
tokens, and contractions such as ``cannot`` are split. Input must be lowercase.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.functions.text import PLAIN_WORD, WHITE_SPACE, WORD_CHARACTER

# Common English abbreviations, without the trailing period. A single letter followed by a period
# is always treated as an abbreviation.
ABBREVIATIONS = (
    "mr mrs ms dr prof rev sr jr gen col capt lt sgt gov sen rep "
    "st mt ft ave blvd rd co corp inc ltd dept govt approx etc vs "
    "jan feb apr aug sep sept oct nov dec"
).split()

# Contractions that the Treebank splits into two tokens.
CONTRACTIONS = (
    "can not",
    "d 'ye",
    "gim me",
    "gon na",
    "got ta",
    "lem me",
    "more 'n",
    "wan na",
)

_SPACE = f"[{WHITE_SPACE}]"
_CLOSING_PUNCTUATION = r"""[\])}>"'»”’]"""
_START = f"(?<!{WORD_CHARACTER})"
_END = f"(?!{WORD_CHARACTER})"
_CLITIC = rf"(?:n't|'(?:s|m|d|ll|re|ve)){_END}"
_FINAL_DOT = rf"\.{_CLOSING_PUNCTUATION}*+\z"

_WORD_PART = "|".join(
    [
        rf"""(?!{_CLITIC})[^{WHITE_SPACE}.,:;?!@#$%&*()\[\]{{}}<>"'`«»“”‘’„-]""",
        r"[,:](?=\p{N})",
        rf"(?!{_FINAL_DOT})\.(?!\.)",
        "-(?!-)",
        f"(?!{_CLITIC})(?<={WORD_CHARACTER})'(?={WORD_CHARACTER})",
    ]
)
_CONTRACTION_PART = "|".join(
    f"{first}(?={second}{_END})|{second}{_END}(?<={_START}{first}{second})"
    for first, second in map(str.split, CONTRACTIONS)
)
_WORD = f"{_CONTRACTION_PART}|{PLAIN_WORD}|(?:{_WORD_PART})++"
_TOKEN = rf"``|''|\.\.++|--|{_CLITIC}|{_WORD}|[^{WHITE_SPACE}]"

# Cheap pre-check: a split never occurs at a visible ASCII character or between plain words.
_BOUNDARY_CANDIDATE = "(?![!-~]| (?<=[a-z] )[a-z])"


def split_sentences(
    text: Column, abbreviations: Iterable[str] = ABBREVIATIONS
) -> Column:
    """Split text after ``?``, ``!`` and any period that does not end an abbreviation or ellipsis."""
    abbrev_pattern = "|".join([r"\p{L}", *map(re.escape, abbreviations)])
    boundary = (
        rf"(?={_SPACE})(?<=[.?!]{_CLOSING_PUNCTUATION}{{0,3}})(?<!\.\.)"
        rf"(?<!{_START}(?<!{WORD_CHARACTER}['’])(?:{abbrev_pattern})\.){_SPACE}++"
    )
    trim_pattern = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
    return F.array_remove(
        F.split(text, f"{_BOUNDARY_CANDIDATE}(?:{boundary}|{trim_pattern})"), ""
    )


def sentence_tokens(sentence: Column) -> Column:
    """Tokenize a single sentence from :func:`split_sentences`."""
    with_open_quotes = F.regexp_replace(
        sentence, rf'(?<![^{WHITE_SPACE}(\[{{<])"', "``"
    )
    return F.regexp_extract_all(
        F.replace(with_open_quotes, F.lit('"'), F.lit("''")), F.lit(_TOKEN), 0
    )


def treebank_tokens(text: Column) -> Column:
    """Tokenize all sentences in ``text`` into one array. Usable as an ``Analyzer`` tokenizer."""
    return F.flatten(F.transform(split_sentences(text), sentence_tokens))
