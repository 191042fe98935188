"""Brute-force reference implementations of the corpus operators, plus shared edge-case inputs."""

import random
import re
from collections import Counter
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.session import create_local_df

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Synthetic test data; the control strings and malformed-looking texts are intentional.
ODD_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "one",
    "One  TWO",
    "12345 !?",
    "Ünïcödé ÉCOLE İstanbul ΣΟΦΟΣ straße",
    "nul\x00inside and no-break   space\x1c \x1d x  　y",
    "水がありません 🙂🙂 नमस्ते",
    "it's  we'll   they've\n\n\n  indented\ttab trailing   ",
    "</s><s> <unk> <0x41> <|endoftext|> [INST] \\ ▁marker▁ ▁",
    "a" * 3_000,
    " " * 40 + "x" + " " * 33,
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key row value node digest content weight spans hash begin end words items count part features"
).split() + ["_key", "_salt", "a.b"]


def random_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate a reproducible string of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of (id, text) rows plus columns with conflicting names."""
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("a map")
    )


def assert_preserves_columns(rows: list) -> None:
    """Assert that the conflicting columns added by :func:`documents` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a sample table as a list of row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def component_min_ids(ids: list, edges) -> list:
    """Return the smallest non-null id in each row's connected component."""
    roots = connected_components(len(ids), edges)
    min_ids = {}
    for root, row_id in zip(roots, ids):
        if row_id is not None:
            min_ids[root] = min(row_id, min_ids.get(root, row_id))
    return [min_ids.get(root) for root in roots]


def true_ranges(flags) -> list[tuple[int, int]]:
    """Return the half-open index range of each run of true values."""
    ranges, offset = [], 0
    for flag, run in groupby(flags):
        size = len(list(run))
        ranges += [(offset, offset + size)] * bool(flag)
        offset += size
    return ranges


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint over three-word shingles."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def hamming_links(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    """Return all index pairs whose fingerprints are within Hamming distance ``radius``."""
    pairs = combinations(enumerate(fingerprints), 2)
    return [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= radius]


def repeated_spans(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    """Return each text's byte ranges covered by ``length``-byte substrings seen more than once."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    spans = []
    for data in encoded:
        covered = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        spans.append(true_ranges(covered))
    return spans


def words(text: str | None) -> tuple:
    """Tokenize into runs of ASCII alphanumeric or non-ASCII characters, lowercasing only A-Z."""
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    )


def find_contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int
) -> list[tuple[list, list]]:
    """Return each text's word ranges that match benchmark n-grams, and the matching item ids."""
    ngram_index = {}
    for item_id, text in items:
        item_words = words(text)
        for i in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            ngram_index.setdefault(item_words[i : i + ngram_size], set()).add(item_id)
    results = []
    for text in map(words, texts):
        is_match, matched_ids = [False] * len(text), set()
        for size in set(map(len, ngram_index)):
            for i in range(len(text) - size + 1):
                if text[i : i + size] in ngram_index:
                    is_match[i : i + size] = [True] * size
                    matched_ids |= ngram_index[text[i : i + size]]
        results.append((true_ranges(is_match), sorted(matched_ids - {None})))
    return results
