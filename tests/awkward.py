"""A small edge-case dataset. All rows are synthetic, including the malformed ones."""

from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_parquet
from tocsin.sources.inputs import SCHEMAS

NAN = float("nan")
MAX_INT64 = 2**63 - 1


def at(minutes: float) -> datetime:
    """Return a timestamp ``minutes`` after 01:00 on the day Central European DST starts."""
    return datetime(2024, 3, 31, 1, 0) + timedelta(minutes=minutes)


RAW_MESSAGES = [
    (9, 1, "a later copy", None, "news"),
    (
        1,
        1,
        "We don't have WATER, it's 3.5 km... the children need tents!",
        "nou pa gen",
        "sms",
    ),
    (2, 2, "　\x1f\x85", None, "sms"),
    (3, 2, "text after a blank first row", None, "sms"),
    (4, 3, None, None, "fax"),
    (5, 3, "", None, "fax"),
    (6, None, "no id, first", None, "radio"),
    (7, None, "no id, first", None, "radio"),
    (10, 4, "​", None, None),
    (11, 5, "The was it", None, "SMS"),
    (12, 6, " ΟΔΟΣ İzmir 🙏🙏 'd'like 'sam o'ves 1,000 a,b x--y ", None, "sms "),
    (
        13,
        7,
        "wolves axes women boxes leaves men its glasses s\nwater water",
        None,
        "news",
    ),
    (14, -8, "#flood @mayor_9 mice geese water", None, ""),
    (15, MAX_INT64, "a-" * 30_000 + "end water", None, "news"),
    (16, 9, "water", None, "news"),
    (17, 10, "Water", None, "news"),
    (18, 11, "nobody labelled these tents", None, "news"),
    (19, 12, "labelled, but with nothing", None, "news"),
    (20, 13, None, None, "news"),
]

RAW_CATEGORIES = [
    (1, 1, "water-1;shelter-01;water- +1 ;fire-0;relevant-2"),
    (2, 1, "fire-1"),
    (3, 2, "lost_with_its_message-1"),
    (4, 3, "only_without_text-1;water-1"),
    (5, None, "no_id-1;broken"),
    (6, None, "no_id-1;broken"),
    (7, 4, "-1;;first-aid-1;housing-x;water-1.0;water-1\n;"),
    (8, 5, " water-1;Water-1;4g_outage-1;id-1;a.b`c-1;éÀ_x'y-1"),
    (9, 6, "water-000000000000000001;fire-0000000000000000001;fire-١"),
    (10, 7, "water-1;shelter-1;\U0001f525-1;￮-1"),
    (11, -8, "fire-1;water-1"),
    (12, MAX_INT64, "water-1"),
    (13, 9, "water-1"),
    (14, 10, "shelter-1"),
    (15, 12, None),
    (16, 12, "water-1"),
    (17, 99, "orphan-1;orphan-1"),
    (18, 98, ""),
]

LABEL_CORRECTIONS = [
    (1, 1, at(50), "fire-1;fire-1;bad"),
    (2, 1, at(10), "made_earlier-1"),
    (3, 9, at(5), "water-1"),
    (4, 9, at(5), "water-0"),
    (4, 9, at(5), "water-0"),
    (5, None, at(5), "water-1"),
    (6, 10, at(99), None),
    (7, 77, at(0), "unknown_id-1"),
    (8, 11, at(0), "shelter-1;-1"),
]

CLASSIFY_REQUESTS = [
    (1, at(0), at(-60), "sms", "Its water was gone"),
    (1, at(0), at(-60), "sms", "Its water was gone"),
    (2, at(0.01), at(-60), "sms", "  ITS  WATER WAS GONE "),
    (3, at(75), None, None, None),
    (4, at(80), at(500), "SMS", " "),
    (5, at(3_000), at(70), None, "the it"),
    (6, at(5_000), at(4_990), "news", "zebras apples zebras apples geese tents"),
]

PAST_MODELS = [
    (1, ["water", "fire", "4g_outage"]),
    (2, ["fire", None, "water", "fire"]),
    (3, []),
    (4, ["never_reviewed"]),
    (5, [f"label_{n}" for n in range(20)]),
]

MODEL_REVIEWS = [
    (1, 1, 70, at(0), "sms", [1, 0, 0], [1, 0, 0], [0.9, 0.5, -0.0]),
    (1, 1, 70, at(0), "sms", [1, 0, 0], [1, 0, 0], [0.9, 0.5, -0.0]),
    (2, 1, 71, at(2_000), None, [1, 1, 2], [0, None, 1], [0.5, NAN, 0.0]),
    (3, 1, 71, at(10), None, [0, 1, 0], [1, 0, 1], [0.5, None, 1.5]),
    (4, 1, None, at(20), "sms", [0, 0, 0], [0, 0, 0], None),
    (5, 1, 70, at(30), "sms", [1, 0], [1, 0], [0.1, 0.2]),
    (6, 1, 72, at(40), "sms", [1, 0, 1], None, [1.0, 0.2, 0.7]),
    (7, 2, 70, at(50), "news", [0, 1, 1, 0], [0, 0, 1, 0], [0.1, 0.2, 0.3, 0.4]),
    (8, 2, 71, at(60), "news", [1, 0, 0, 1], [1, 1, 0, 0], [0.6, 0.2, 0.3, 0.4]),
    (9, 3, 70, at(70), "news", [], [], []),
    (10, None, 70, at(80), "news", [1], [1], [1.0]),
    (11, 42, 70, at(90), "news", [1], [1], [1.0]),
    (12, 2, None, at(99), "", None, [1, 1, 0, 0, 1], [0.6, 0.2, 0.3, 0.4]),
]

STOP_WORDS = [
    (word, "english") for word in "the the it its was we do have a".split()
] + [("water", "vessarin")]

LEXICON = [
    *[
        (word, "noun")
        for word in "water tent tent child wolf ax axe axis woman box leaf".split()
    ],
    *[(word, "noun") for word in "leave men man it wa glass glasses mouse".split()],
    (" Goose", "noun"),
    ("need", "verb"),
    ("apple", "adjective"),
]

IRREGULAR_FORMS = [
    ("children", "child", "noun"),
    ("children", "child", "noun"),
    ("axes", "axis", "noun"),
    ("axes", "axe", "noun"),
    ("boxes", "missing_base", "noun"),
    ("geese", " Goose", "noun"),
    ("mice", "mouse", "verb"),
]

TABLES = {
    "raw_messages": RAW_MESSAGES,
    "raw_categories": RAW_CATEGORIES,
    "label_corrections": LABEL_CORRECTIONS,
    "classify_requests": CLASSIFY_REQUESTS,
    "model_reviews": MODEL_REVIEWS,
    "past_models": PAST_MODELS,
    "stop_words": STOP_WORDS,
    "lexicon": LEXICON,
    "irregular_forms": IRREGULAR_FORMS,
}


def write_data_dir(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)
