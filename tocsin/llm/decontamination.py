"""Benchmark decontamination with DataFrame functions alone.

The hashes of the benchmark's word windows are broadcast as a set, and every window of every
document is looked up in it where the document lies. Only hits leave the scan; they are then
compared word for word, so a hash collision can cost time but never flags a document.
"""

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.arrays import let
from tocsin.llm.frames import join_lookup, digest, store, as_valid_text
from tocsin.llm.spans import merge_spans, coalesce_spans, outside
from tocsin.operators.joins import lookup_join

# Words consist of ASCII letters and digits and of all characters beyond ASCII.
WORD_CHARACTERS = r"a-z0-9\x{80}-\x{10FFFF}A-Z"
WORD = f"[{WORD_CHARACTERS}]+"
SEPARATOR = f"[^{WORD_CHARACTERS}]"


@dataclass(frozen=True)
class WindowSettings:
    """How many consecutive words of a benchmark item make a window; a shorter item is one window.

    No broadcast holds more than about ``broadcast_hashes`` hashes. A benchmark with more is dealt
    into several sets, and the corpus is scanned once for each.
    """

    words: int = 10
    broadcast_hashes: int = 4_000_000


def normalized_words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WindowSettings = WindowSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``leaked_spans``, the maximal ranges of words inside windows, and ``leaked_items``.

    ``benchmark`` has ``item_id`` and ``text``; other columns are ignored. ``leaked_items`` holds
    the distinct ids whose windows occur, sorted; an item with a null id marks words but is not
    listed. Null and wordless texts have no words on either side. Repeated rows get equal results,
    an empty benchmark leaves every document clean, and no documents give no rows.
    """
    hits = _verified_hits(
        docs.select(as_valid_text(text_column).alias("text")), benchmark, settings
    )
    items = hits.groupBy("digest").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    leaks = store(merge_spans(hits).join(items, "digest")).rows
    joined, found = join_lookup(docs, digest(as_valid_text(text_column)), leaks)
    no_items = F.array().cast(leaks.schema["items"].dataType)
    return (
        joined.withColumn("leaked_spans", coalesce_spans(F.col(found).spans))
        .withColumn("leaked_items", F.coalesce(F.col(found)["items"], no_items))
        .drop(found)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WindowSettings = WindowSettings(),
    text_column: str = "text",
) -> DataFrame:
    """The unchanged rows in which :func:`with_contamination` finds no window."""
    hits = _verified_hits(
        docs.select(as_valid_text(text_column).alias("text")), benchmark, settings
    )
    leaks = store(hits.groupBy("digest").count()).rows
    joined, found = join_lookup(docs, digest(as_valid_text(text_column)), leaks)
    return joined.where(F.col(found).isNull()).drop(found)


def remove_leaked_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WindowSettings = WindowSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Like :func:`with_contamination`, but also cut each hit word and the separators after it."""
    text = as_valid_text(text_column)
    spans = F.col("leaked_spans")
    kept = let(
        F.regexp_extract_all(text, F.lit(f"{WORD}{SEPARATOR}*"), 0),
        lambda words: F.flatten(
            outside(spans, F.size(words), lambda at, n: F.slice(words, at, n))
        ),
    )
    cut = F.concat_ws("", F.regexp_extract(text, f"^{SEPARATOR}*", 0), kept)
    return with_contamination(docs, benchmark, settings, text_column).withColumn(
        text_column, F.when(F.size(spans) > 0, cut).otherwise(F.col(text_column))
    )


def _verified_hits(
    texts: DataFrame, benchmark: DataFrame, settings: WindowSettings
) -> DataFrame:
    """The ``digest`` of the text, ``begin``, ``end`` and ``item_id`` of each window that occurs."""
    items = benchmark.select("item_id", as_valid_text("text").alias("text"))
    item_width = F.array(F.least(F.size("words"), F.lit(settings.words)))
    known = store(
        _extract_windows(items, "item_id", item_width).drop("begin").distinct()
    ).rows
    count, widths = known.agg(F.count("*"), F.collect_set("width")).first()

    named = texts.withColumn("digest", digest(F.col("text")))
    windows = _extract_windows(
        named, "digest", F.lit(sorted(widths) or [settings.words])
    )
    sets = count // settings.broadcast_hashes + 1
    candidates = []
    for number in range(sets):
        hashes = (
            known.where(F.pmod("hash", F.lit(sets)) == number).select("hash").distinct()
        )
        candidates.append(
            store(windows.join(F.broadcast(hashes), "hash", "left_semi")).rows
        )
    hits = lookup_join(
        reduce(DataFrame.union, candidates), known, ["hash", "width", "window"]
    )
    return hits.selectExpr("digest", "begin", "begin + width AS end", "item_id")


def _extract_windows(texts: DataFrame, key: str, widths: Column) -> DataFrame:
    """Every run of words of each of ``widths``, with its place and its hash.

    Generated code joins the words of a ``window`` only for rows that get past the next join.
    """
    begin, width = F.col("begin"), F.col("width")
    return (
        texts.select(
            key, F.explode(F.array(normalized_words(F.col("text")))).alias("words")
        )
        .withColumn("word_hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("width", F.explode(widths))
        .where(width.between(1, F.size("words")))
        .withColumn("begin", F.explode(F.sequence(F.lit(0), F.size("words") - width)))
        .select(
            key,
            begin,
            width,
            F.xxhash64(F.slice("word_hashes", begin + 1, width)).alias("hash"),
            F.concat_ws(" ", F.slice("words", begin + 1, width)).alias("window"),
        )
    )
