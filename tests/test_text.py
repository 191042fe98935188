"""Tests for text and label expressions against hand-computed results and Python equivalents."""

import random
import sys
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, evaluate, sql_rows
from tocsin.functions.arrays import tally
from tocsin.functions.labels import display_name
from tocsin.functions.sentences import split_sentences, treebank_tokens
from tocsin.functions.text import (
    clean_token,
    is_blank,
    lower_case,
    ngrams_up_to,
    word_tokens,
)
from tocsin.operators import tfidf
from tocsin.operators.analyzer import Analyzer
from tocsin.plans import text, text_sql
from tocsin.plans.data_folder import DataFolder
from tocsin.sources.word_lists import build_training_analyzer


def assert_tokens(spark, tokenizer, cases: dict[str | None, str]) -> None:
    actual = evaluate(spark, lambda value: tokenizer(lower_case(value)), cases)
    assert dict(zip(cases, map(" ".join, actual))) == cases


def test_is_blank_matches_python_strip(spark):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    values = [*spaces, "".join(spaces), "", "​", "﻿", "\x00", " a "]
    assert evaluate(spark, is_blank, [*values, None]) == [
        *(not v.strip() for v in values),
        False,
    ]


def test_word_tokens(spark):
    cases = {
        "We don't have water, it's 3.5 km": "we do n't have water , it 's 3.5 km",
        "Port-au-Prince... 1,000 tents! Café": "port-au-prince ... 1,000 tents ! café",
        "at 10:30--or 'sooner', they'll don’t": "at 10:30 -- or ' sooner ' , they 'll don ’ t",
        " \n ": "",
        None: "",
    }
    assert_tokens(spark, word_tokens, cases)


def test_treebank_tokens(spark):
    cases = {
        "Dr. Lee lives at St. Mary. We cannot go.": "dr. lee lives at st. mary . we can not go .",
        'He said "send tents." Then ("now") left': (
            "he said `` send tents . '' then ( `` now '' ) left"
        ),
        "Gonna wanna, gotta; lemme gimme!": "gon na wan na , got ta ; lem me gim me !",
        "cannoted scannot nothing nap": "cannoted scannot nothing nap",
        "The U.S. sent $3.88, e.g. to J. Doe. ": "the u.s. sent $ 3.88 , e.g. to j. doe .",
        "I don't. It's O'Neil's dogs' food": "i do n't . it 's o'neil 's dogs ' food",
        "Wait... what?! 1,000 at 10:30--ok": "wait ... what ? ! 1,000 at 10:30 -- ok",
        "shoes, coats etc. in store\n": "shoes , coats etc. in store",
        "a-" * 30_000 + "z": "a-" * 30_000 + "z",
        None: "",
    }
    assert_tokens(spark, treebank_tokens, cases)


def test_split_sentences_accepts_custom_abbreviations(spark):
    actual = evaluate(
        spark, lambda v: split_sentences(v, ["hosp"]), [" to hosp. now. dr. no! ok "]
    )
    assert actual == [["to hosp. now.", "dr.", "no!", "ok"]]


@pytest.mark.parametrize("folder", ["sample", "awkward_rows"])
def test_sentence_tokenization_drops_only_whitespace(spark, request, folder):
    def normalize(value: str) -> str:
        return "".join(value.split()).replace("``", "''").replace('"', "''")

    data_dir = request.getfixturevalue(folder)
    rebuilt = {}
    for row in sorted(text.sentence_aware_tokenize(spark, data_dir).collect()):
        assert row.n_tokens == len(row.tokens.split(" ")) > 0
        rebuilt[row.id] = rebuilt.get(row.id, "") + normalize(row.tokens)
    originals = sql_rows(data_dir, text_sql.LOWERCASE_TEXT)
    assert rebuilt == {row_id: normalize(message) for row_id, message in originals}


def test_training_and_serving_analyzers(spark, awkward_rows):
    data = DataFolder(spark, awkward_rows)
    df = spark.createDataFrame(
        [(1, "The children need tents!"), (2, None)], "id int, t string"
    )
    for analyzer, expected_terms in [
        (data.analyzer, "child need tent !"),
        (Analyzer.for_serving(data.lemmas), "the child need tent !"),
        (build_training_analyzer(spark), "children need tents !"),
    ]:
        assert_rows(analyzer.analyze(df, "t"), [(1, expected_terms.split()), (2, [])])


def test_analyzer_accepts_pandas_udf_tokenizer(spark):
    @F.pandas_udf("array<string>")
    def split_on_slash(texts: pd.Series) -> pd.Series:
        return texts.str.split("/")

    rows = [(1, "Water/water/food"), (2, "water/TENT"), (3, "water")]
    corpus = Analyzer(tokenizer=split_on_slash).analyze(
        spark.createDataFrame(rows, ["id", "t"]), "t"
    )
    assert_rows(
        tfidf.tfidf(corpus).select("id", "term", F.round("weight", 6)),
        [
            (1, "food", 0.646129),
            (1, "water", 0.763228),
            (2, "tent", 0.861037),
            (2, "water", 0.508542),
            (3, "water", 1.0),
        ],
    )


def test_ngrams(spark):
    values = [[], ["a"], ["a", "b", "c"]]
    actual = evaluate(
        spark, lambda terms: ngrams_up_to(terms, 3), values, "array<string>"
    )
    assert actual == [[], ["a"], ["a", "b", "c", "a b", "b c", "a b c"]]


@pytest.fixture(scope="module")
def random_strings() -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices("aAbÉéßǆ4_ '.\t\xa0中🙏", k=rng.randrange(9)))
        for _ in range(500)
    ]


def test_tally_matches_python_counter(spark, random_strings):
    actual = evaluate(
        spark, tally, [list(value) for value in random_strings], "array<string>"
    )
    assert actual == [sorted(Counter(value).items()) for value in random_strings]


def test_display_name_matches_python_title_case(spark, random_strings):
    expected = [name.replace("_", " ").title() for name in random_strings]
    assert evaluate(spark, display_name, [*random_strings, None]) == [*expected, None]


def test_clean_token_lowercases_and_strips_whitespace(spark, random_strings):
    expected = [token.lower().strip() for token in random_strings]
    assert evaluate(spark, clean_token, random_strings) == expected
