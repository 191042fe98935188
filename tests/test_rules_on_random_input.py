"""Compare tokenization, lemmatization and label parsing with Python reference implementations.

The Spark expressions are optimized for speed, so they are fuzzed with near-miss strings.
"""

import random
import re

from tests.support import assert_rows, evaluate
from tocsin.functions.labels import count_broken_entries, positive_names
from tocsin.functions.text import lower_case, word_tokens
from tocsin.operators.analyzer import PLURAL_ENDINGS, noun_lemmas
from tocsin.session import create_local_df
from tocsin.sources.inputs import SCHEMAS


def random_strings(
    fragments: list[str], max_fragments: int, count: int, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_word_tokens(spark):
    fragments = [
        *"an't sd_-./,:3²  \n\xa0éΣİ’́🙏",
        "n't",
        "N'T",
        "'ll",
        "'ve",
        "..",
        "can",
    ]
    token_pattern = (
        r"n't|\w+(?:[-./]\w+|[,:][\d²]+)*|'(?:s|m|d|ll|re|ve)(?!\w)|\.\.\.|--|\S"
    )
    texts = random_strings(fragments, 12, 5_000)
    expected = [
        re.findall(token_pattern, text.lower().replace("n't", " n't")) for text in texts
    ]
    assert (
        evaluate(spark, lambda text: word_tokens(lower_case(text)), texts) == expected
    )


def test_label_entries(spark):
    strings = random_strings([*";;-a 0+2\n", "-1", "-1", "0" * 17, "1"], 9, 5_000)
    entry_matches = [
        [
            re.fullmatch(r"([^-]*)- *\+?([0-9]{1,18}) *", entry)
            for entry in string.split(";")
        ]
        for string in strings
    ]
    expected_names = [
        [match[1] for match in matches if match and int(match[2]) == 1]
        for matches in entry_matches
    ]
    assert evaluate(spark, positive_names, strings) == expected_names
    assert evaluate(spark, count_broken_entries, strings) == [
        matches.count(None) for matches in entry_matches
    ]


def test_lemmas(spark):
    fragments = [*"asexyfiv", "es", "ch", "man", "men"]
    nouns = set(random_strings(fragments, 3, 300, seed=1))
    irregular_forms = list(
        zip(
            random_strings(fragments, 2, 60, seed=2),
            random_strings(fragments, 3, 60, seed=3),
        )
    )

    def lemmatize(token: str) -> str:
        bases = [base for form, base in irregular_forms if form == token] or [
            token.removesuffix(plural) + singular
            for plural, singular in PLURAL_ENDINGS.items()
            if token.endswith(plural)
        ]
        candidates = nouns.intersection([token, *bases])
        return min(
            candidates, key=lambda word: (len(word), word != token, word), default=token
        )

    stems = {noun[:end] for noun in nouns for end in range(len(noun) + 1)}
    tokens = {stem + plural for stem in stems for plural in PLURAL_ENDINGS} | set(
        dict(irregular_forms)
    )
    lemmas_df = noun_lemmas(
        create_local_df(spark, [(noun, "noun") for noun in nouns], SCHEMAS["lexicon"]),
        create_local_df(
            spark,
            [(*pair, "noun") for pair in irregular_forms],
            SCHEMAS["irregular_forms"],
        ),
    )
    assert_rows(
        lemmas_df,
        [(token, lemmatize(token)) for token in tokens if lemmatize(token) != token],
    )
