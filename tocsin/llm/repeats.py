"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

An index of the full corpus would not fit in one task, so the corpus is partitioned by content:

1. Texts are split into pieces such that identical windows always fall in pieces with the same
   anchor (see ``winnowing``). A piece whose anchor occurs once has no repeats and is dropped.
2. The remaining pieces are hash-partitioned into groups by anchor and into shards by content.
   Identical pieces are deduplicated into one weighted row, so duplicates add no indexing cost.
3. One stage builds the BWT of each shard. The next merges the BWTs of each group and derives the
   repeated intervals from the merged longest common prefixes (see ``bwt``).

Pieces of a skewed anchor that would overflow a group are split again with longer anchors, up to
the full window if necessary. This bounds the group size while keeping the result exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.arrays import let
from tocsin.llm import bwt, winnowing
from tocsin.llm.batches import (
    bounded_ranges,
    raw_bytes,
    run_starts,
    slice_text_batches,
    to_list,
)
from tocsin.llm.frames import SLICE_BYTES, join_lookup, as_utf8_bytes, digest, store
from tocsin.llm.spans import merge_spans, coalesce_spans, outside
from tocsin.operators.joins import lookup_join

SHARDS_PER_GROUP = 4
MAX_SHARD_BYTES = bwt.MAX_SHARD_SUFFIXES // 2
MAX_LENGTH = bwt.MAX_STRING_BYTES - 2 * winnowing.MAX_CHUNK_WINDOWS


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for repeated substring detection.

    ``length`` is the minimum repeat length in bytes. ``group_bytes`` is the mean size of a group,
    which one task merges at once; it does not affect the result. Merging uses about 150 bytes of
    memory per input byte.
    """

    length: int = 200
    group_bytes: int = 256 << 10

    def __post_init__(self):
        if not 1 <= self.length <= MAX_LENGTH:
            raise ValueError(f"the length must lie between 1 and {MAX_LENGTH}")


def with_repeated_spans(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``repeated_spans``: the maximal byte ranges of each text covered by repeated substrings.

    A substring of ``settings.length`` UTF-8 bytes is repeated if it also starts at another position
    in the same or another text. Every occurrence is covered, and matches never cross text
    boundaries. Duplicate rows count as repeats of each other. Null, empty and shorter texts have no
    spans. Empty input produces empty output.
    """
    content = as_utf8_bytes(text_column)
    texts = docs.where(F.length(content) >= settings.length).select(
        digest(content).alias("digest"),
        F.lit(1).cast("long").alias("weight"),
        content.alias("content"),
    )
    spans = store(
        _repeated_spans(texts, settings, max(settings.length * 2 // 3, 1))
    ).rows
    joined, lookup_column = join_lookup(docs, digest(content), spans)
    return joined.withColumn(
        "repeated_spans", coalesce_spans(F.col(lookup_column).spans)
    ).drop(lookup_column)


def remove_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Apply :func:`with_repeated_spans` and remove those spans from each text.

    Partially covered characters are removed entirely, so valid UTF-8 stays valid. Nulls are
    preserved.
    """
    spans = F.col("repeated_spans")
    remaining = let(
        as_utf8_bytes(text_column),
        lambda raw: bytes_outside_spans(raw, _align_to_char_boundaries(raw, spans)),
    )
    text = F.when(F.size(spans) > 0, remaining.cast("string")).otherwise(
        F.col(text_column)
    )
    return with_repeated_spans(docs, settings, text_column).withColumn(
        text_column, text
    )


def bytes_outside_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``content`` that fall outside ``spans``."""

    def concat_gaps(raw: Column) -> Column:
        gaps = outside(
            spans, F.length(raw), lambda pos, n: F.substring(raw, pos, n).cast("string")
        )
        return F.concat_ws("", gaps).cast("binary")

    return let(content, concat_gaps)


def _align_to_char_boundaries(raw: Column, spans: Column) -> Column:
    def is_boundary(pos: Column) -> Column:
        return (pos == 0) | ~F.substring(raw, pos + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    def align(pos: Column, step: int) -> Column:
        candidates = F.array(*[pos + step * n for n in range(4)])
        return F.coalesce(F.get(F.filter(candidates, is_boundary), 0), pos)

    return F.transform(
        spans,
        lambda s: F.struct(
            align(s.begin, -1).alias("begin"), align(s.end, 1).alias("end")
        ),
    )


def _repeated_spans(
    texts: DataFrame, settings: RepeatSettings, choices: int
) -> DataFrame:
    """Return the ``spans`` of each ``digest`` that has repeats.

    Each input row counts as ``weight`` occurrences of its ``content``.
    """
    pieces = _shared_pieces(texts, settings.length, choices)
    distinct_pieces = store(
        pieces.groupBy("anchor", "content")
        .agg(F.sum("weight").alias("weight"))
        .select(digest(F.col("content")).alias("digest"), "weight", "content", "anchor")
    )
    non_skewed, skewed = _split_skewed_anchors(
        distinct_pieces.rows, 2 * settings.group_bytes
    )
    if choices == 1 or skewed is None:
        spans = _search_groups(distinct_pieces.rows, settings)
    else:
        skewed_spans = _repeated_spans(skewed, settings, max(choices // 8, 1))
        spans = _search_groups(non_skewed, settings).union(
            skewed_spans.select("digest", F.inline("spans"))
        )
    piece_spans = store(spans.withColumnRenamed("digest", "piece")).rows
    distinct_pieces.release()

    piece_offsets = pieces.select(
        "digest", "offset", digest(F.col("content")).alias("piece")
    )
    joined = lookup_join(piece_offsets, piece_spans, ["piece"])
    return merge_spans(
        joined.selectExpr("digest", "offset + begin begin", "offset + end end")
    )


def _shared_pieces(texts: DataFrame, length: int, choices: int) -> DataFrame:
    """Split the distinct texts and materialize the pieces whose anchor occurs more than once."""
    schema = "digest binary, offset int, size int, anchor long, occurrences long"
    anchors = store(
        texts.mapInArrow(partial(_split_into_pieces, length, choices), schema)
    )
    repeated = (
        anchors.rows.groupBy("anchor")
        .agg(F.sum("occurrences").alias("n"))
        .where("n > 1")
    )
    candidates = store(
        lookup_join(
            anchors.rows, store(repeated.drop("n")).rows, ["anchor"], "left_semi"
        )
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_set(F.struct("offset", "size", "anchor"))).alias(
                "pieces"
            )
        )
    ).rows
    anchors.release()

    distinct_texts = texts.groupBy("digest").agg(
        F.sum("weight").alias("weight"), F.first("content").alias("content")
    )
    # Extract substrings before exploding the array to avoid copying a long text once per piece.
    extracted = F.transform(
        "pieces",
        lambda p: p.withField(
            "content", F.substring("content", p.offset + 1, p["size"])
        ),
    )
    return store(
        distinct_texts.join(candidates, "digest").select(
            "digest", "weight", F.inline(extracted)
        )
    ).rows


def _split_skewed_anchors(
    pieces: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split pieces into ``(non_skewed, skewed)``, where ``skewed`` is None if there is no skew.

    An anchor is skewed if the total size of its pieces exceeds ``max_bytes``.
    """
    sizes = pieces.groupBy("anchor").agg(F.sum(F.length("content")).alias("bytes"))
    skewed_anchors = store(
        sizes.where(F.col("bytes") > max_bytes).select("anchor")
    ).rows
    if skewed_anchors.isEmpty():
        return pieces, None
    return (
        lookup_join(pieces, skewed_anchors, ["anchor"], "left_anti"),
        store(
            lookup_join(pieces, skewed_anchors, ["anchor"], "left_semi").drop("anchor")
        ).rows,
    )


def _search_groups(pieces: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Index distinct pieces by shard, merge the shards by group and return the repeated spans."""
    total_bytes = pieces.agg(F.sum(F.length("content"))).first()[0] or 0
    group = F.pmod(F.xxhash64("anchor"), F.lit(total_bytes // settings.group_bytes + 1))
    shard = F.pmod(F.xxhash64("digest"), F.lit(SHARDS_PER_GROUP))
    # Both stages are expensive per byte, so AQE must not coalesce their partitions by size.
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_schema = (
        "group long, transform binary, digests array<binary>, weights array<long>"
    )
    return (
        pieces.select(
            group.alias("group"), shard.alias("shard"), "digest", "weight", "content"
        )
        .repartition(n_partitions, "group", "shard")
        .groupBy("group", "shard")
        .applyInArrow(_build_shard, shard_schema)
        .repartition(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(
            lambda shards: _merge_shards(shards, settings.length),
            "digest binary, begin int, end int",
        )
    )


def _split_into_pieces(
    length: int, choices: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in bounded_ranges(raw_bytes(batch["content"])[1], SLICE_BYTES):
            texts = batch[begin:end]
            pieces = winnowing.chunk_texts(
                *raw_bytes(texts["content"]), length, choices
            )
            yield pa.record_batch(
                {
                    "digest": texts["digest"].take(pieces.text),
                    "offset": pieces.offset.astype(np.int32),
                    "size": pieces.size.astype(np.int32),
                    "anchor": pieces.anchor,
                    "occurrences": texts["weight"].to_numpy()[pieces.text]
                    + pieces.is_periodic,
                }
            )


def _build_shard(pieces: pa.Table) -> pa.Table:
    """Build the BWT of a shard's pieces, splitting an oversized shard into several parts."""
    parts = list(
        slice_text_batches([pieces["content"].combine_chunks()], MAX_SHARD_BYTES)
    )
    offsets = pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())
    return pa.table(
        {
            "group": pieces["group"][: len(parts)],
            "transform": [bwt.build(*raw_bytes(part)).to_bytes() for part in parts],
            "digests": pa.ListArray.from_arrays(
                offsets, pieces["digest"].combine_chunks()
            ),
            "weights": pa.ListArray.from_arrays(
                offsets, pieces["weight"].combine_chunks()
            ),
        }
    )


def _merge_shards(shards: pa.Table, length: int) -> pa.Table:
    """Merge one group's BWTs and return the spans of its pieces covered by repeated windows."""
    transforms = to_list(shards["transform"].combine_chunks())
    merged = bwt.merge(
        [bwt.Transform.from_bytes(serialized) for serialized in transforms]
    )
    weights = pc.list_flatten(shards["weights"]).to_numpy()
    piece_indices, offsets = bwt.find_repeated_windows(merged, weights, length)
    is_span_start = run_starts(piece_indices) | (np.diff(offsets, prepend=0) > length)
    return pa.table(
        {
            "digest": pc.list_flatten(shards["digests"]).take(
                piece_indices[is_span_start]
            ),
            "begin": offsets[is_span_start].astype(np.int32),
            "end": (offsets[np.roll(is_span_start, -1)] + length).astype(np.int32),
        }
    )
