"""Compare reports with hand-calculated results on small inputs."""

import pytest

from tests import awkward
from tests.support import assert_rows
from tocsin.plans.catalog import PLANS

NOW = awkward.at(0)
TABLES = {
    "raw_messages": [
        (1, 1, "water cans", None, "sms"),
        (2, 2, "water", None, "sms"),
        (3, 3, "fire cans", None, "sms"),
        (4, 4, "smoke", None, "sms"),
    ],
    "raw_categories": [(1, 1, "a-1"), (2, 2, "a-1"), (3, 3, "b-1"), (4, 4, "b-1")],
    "label_corrections": [
        (1, 1, NOW, "a-1;b-1"),
        (2, 3, NOW, "b-1"),
        (3, 3, NOW, "b-0"),
    ],
    "classify_requests": [
        (1, NOW, NOW, "sms", "Can water mud"),
        (2, NOW, NOW, "sms", "ash mud"),
    ],
    "stop_words": [("can", "english")],
    "lexicon": [("can", "noun")],
    "past_models": [(1, ["a", "b"]), (2, ["b"])],
    "model_reviews": [
        (1, 1, 7, NOW, "sms", [1, 0], [0, 1], [0.45, 0.95]),
        (2, 1, 8, NOW, "sms", [1, 1], [0, 1], [0.25, 1.0]),
        (3, 2, 7, NOW, "sms", [0], [0], None),
        (4, 2, 8, NOW, "sms", [1], [1], None),
    ],
}
EXPECTED = {
    "compare_models": [(1, 2, 1, 2, 1, 0, 1, 0)],
    "label_confusions": [(1, 1, 2, "a", "b", 1, 0.5)],
    "tune_thresholds": [(1, 1, "a", 0.25, 1.0, 0.0), (1, 2, "b", 1.0, 1.0, 2 / 3)],
    "score_calibration": [
        (1, 1, "a", 2, 1, 0.25, 1.0),
        (1, 1, "a", 4, 1, 0.45, 1.0),
        (1, 2, "b", 9, 2, 0.975, 0.5),
    ],
    "correction_impact": [("a", 1, 0, 0), ("b", 0, 1, 1)],
    "label_top_terms": [
        ("a", 1, "water", 2, 4.0),
        ("b", 1, "fire", 1, 4 / 3),
        ("b", 2, "smoke", 1, 4 / 3),
    ],
    "unknown_term_rate": [(NOW.date(), 2, 4, 3, 0.75, 1, "mud")],
    "analyzer_mismatch": [(1, "can", 0, 1)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return awkward.write_data_dir(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    assert_rows(PLANS[name](spark, folder), EXPECTED[name])
