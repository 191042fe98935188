"""Read and write a corpus as one stream of token ids, in seekable Simple-8b files for training.

A dataset is a directory with ``shards/*.s8b`` and a Parquet table ``manifest`` with each shard's
``file``, its ``start`` in the stream, its ``n_tokens`` and its documents' ``ids``. Each task
attempt writes to unique file names and Spark commits the manifest last, so orphaned shards from a
lost executor are never read. The shard layout is little-endian:

=========  ===============================================================================
header     ``TOCSIN8B``, then the document, block, word and escape counts as int64
documents  int64 per document plus an end entry: its token offset within the shard
blocks     three int64 per block plus an end entry: its id, word and escape offsets
words      uint64 each (see ``simple8b``)
escapes    uint32 each
=========  ===============================================================================
"""

import json
import os
import sys
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, pairwise
from pathlib import Path
from string import ascii_letters, punctuation, whitespace
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tocsin.llm import simple8b
from tocsin.llm.batches import bounded_ranges, sizes_to_offsets, raw_bytes
from tocsin.llm.frames import SLICE_BYTES, store, as_valid_text
from tocsin.llm.words import WordCache, Words
from tocsin.operators.ranking import running_totals
from tocsin.sources.files import SharedPath

MAGIC = b"TOCSIN8B"
TOKEN_BATCH_SIZE = 1 << 20
WORDS_PER_RUN = 64


@dataclass(frozen=True)
class TokenFormat:
    """Encoding settings, including the end-of-document id and the target shard size in tokens.

    Codes wider than ``inline_bits`` are escaped; at 15, at least four ids fit in a word. With
    ``special_as_text``, special token strings inside a document are encoded as ordinary text.
    """

    end_id: int
    shard_ids: int = 16 << 20
    inline_bits: int = 15
    special_as_text: bool = False


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    settings: TokenFormat,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode the texts with a ``tokenizers`` file and write them to a new ``path`` in id order.

    A null or empty text encodes to just the end id. Null ids sort first, ties are broken by text
    hash, and duplicate rows are kept. Other columns are ignored; empty input writes no shards. The
    tokenizer is read on the driver, and ``path`` must be accessible through ``pyarrow``.
    """
    target = SharedPath(docs.sparkSession, path)
    if target.exists():
        raise FileExistsError(path)
    texts = docs.select(
        F.col(id_column).alias("id"), as_valid_text(text_column).alias("text")
    )
    sort_keys = ["id", F.xxhash64("text")]
    write = partial(
        _write_shards, target.uri(), _Vocabulary.read(tokenizer_path), settings
    )
    schema = StructType.fromDDL("file string, number long, n_tokens long")
    shards = store(
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write, schema.add("ids", ArrayType(texts.schema["id"].dataType)))
        .withColumn("range", F.spark_partition_id())
    ).rows
    with_ends = running_totals(
        shards, [], ["number"], {"end": F.col("n_tokens")}, block="range"
    )
    manifest = with_ends.selectExpr(
        "file", "end - n_tokens AS start", "n_tokens", "ids"
    )
    manifest.write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, id_column: str = "doc_id"
) -> DataFrame:
    """Read each document's id, ``start`` offset, ``token_ids`` and checksum ``ids_crc32``."""
    return _read(spark, path, id_column, with_ids=True)


def summarize_token_files(
    spark: SparkSession, path: str, id_column: str = "doc_id"
) -> DataFrame:
    """Decode all shards like :func:`read_token_files`, but omit ``token_ids`` from the output."""
    return _read(spark, path, id_column, with_ids=False)


def serialize_shard(doc_offsets: np.ndarray, packed: simple8b.PackedIds) -> bytes:
    """Serialize document offsets and packed token ids in the shard file format."""
    sizes = (
        len(doc_offsets) - 1,
        len(packed.offsets) - 1,
        len(packed.words),
        len(packed.escapes),
    )
    index = np.concatenate([sizes, doc_offsets, packed.offsets.ravel()]).astype("<i8")
    return b"".join(
        [MAGIC, index, packed.words.astype("<u8"), packed.escapes.astype("<u4")]
    )


def parse_shard(content: bytes) -> tuple[np.ndarray, simple8b.PackedIds]:
    """Parse the output of :func:`serialize_shard`. Zero-copy, so it also works on a memory map."""
    if content[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token shard")
    n_documents, n_blocks, n_words, n_escapes = np.frombuffer(
        content, "<i8", 4, len(MAGIC)
    )
    bounds = np.cumsum(
        [len(MAGIC) + 32, 8 * (n_documents + 1), 24 * (n_blocks + 1), 8 * n_words]
    )
    if len(content) != bounds[-1] + 4 * n_escapes:
        raise ValueError("the token shard is incomplete")
    _, documents, blocks, words, escapes = np.split(
        np.frombuffer(content, np.uint8), bounds
    )
    blocks = blocks.view("<i8").reshape(-1, 3)
    return documents.view("<i8"), simple8b.PackedIds(
        words.view("<u8"), escapes.view("<u4"), blocks
    )


def byte_level_split_pairs(definition: dict) -> np.ndarray:
    """Return a mask of byte pairs the tokenizer always splits; all false unless plain byte-level."""
    mask = np.zeros((256, 256), bool)
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
    ):
        mask[:, list(whitespace.encode())] = True
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        mask[
            [space.encode()[-1] for space in characters[np.strings.isspace(characters)]]
        ] = False
        mask[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = True
        for token in added:
            for pair in pairwise(token["content"].encode()):
                mask[pair] = False
    return mask


@dataclass(frozen=True)
class _Vocabulary:
    """A tokenizer's definition, its split pairs and, if it has any, each token's byte length."""

    definition: str
    cuts: np.ndarray
    token_bytes: np.ndarray | None

    @classmethod
    def read(cls, path: str) -> "_Vocabulary":
        """Read a ``tokenizers`` file."""
        definition = Path(path).read_text("utf-8")
        parsed = json.loads(definition)
        split_pairs = byte_level_split_pairs(parsed)
        if not split_pairs.any():
            return cls(definition, split_pairs, None)
        sizes = {
            token_id: len(token) for token, token_id in parsed["model"]["vocab"].items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in parsed["added_tokens"]
        }
        token_bytes = np.bincount(list(sizes), list(sizes.values()))
        return cls(definition, split_pairs, token_bytes.astype(np.int32))

    def encode(self, tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
        """Encode each word as 32-bit ids, joining words into runs to amortize call overhead."""
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        if self.token_bytes is None:
            return [
                np.array(encoding.ids, np.uint32).tobytes()
                for encoding in encode(words)
            ]
        data, offsets = raw_bytes(pa.array(words, pa.large_string()))
        can_append = self.cuts[data[offsets[:-1] - 1], data[offsets[:-1]]]
        can_append[::WORDS_PER_RUN] = False
        bounds = pairwise([*np.flatnonzero(~can_append).tolist(), len(words)])
        runs = encode(["".join(words[begin:end]) for begin, end in bounds])
        ids = np.fromiter(chain.from_iterable(run.ids for run in runs), np.uint32)
        positions = (
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets)
            * ids.itemsize
        )
        packed = ids.tobytes()
        return [packed[begin:end] for begin, end in pairwise(positions.tolist())]


def _packed_slices(
    vocabulary: _Vocabulary, settings: TokenFormat, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, simple8b.PackedIds]]:
    """Yield the document ids, token counts and packed tokens of each slice of documents."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = settings.special_as_text
    cached_encode = WordCache(partial(vocabulary.encode, tokenizer))
    for batch in batches:
        for begin, end in bounded_ranges(raw_bytes(batch["text"])[1], SLICE_BYTES):
            words = Words.split(batch["text"][begin:end], vocabulary.cuts)
            tokens, offsets = words.join_ids(cached_encode(words.distinct))
            tokens = np.insert(tokens, offsets[1:], settings.end_id)
            packed = simple8b.pack(tokens, settings.inline_bits)
            yield pa.concat_arrays([batch["id"][begin:end]]), np.diff(
                offsets
            ) + 1, packed


def _write_shards(
    uri: str,
    vocabulary: _Vocabulary,
    settings: TokenFormat,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, base_dir = _resolve_filesystem(uri)
    slices = _packed_slices(vocabulary, settings, batches)
    for shard_index in count():
        buffered, n_tokens = [], 0
        while n_tokens < settings.shard_ids and (part := next(slices, None)):
            buffered.append(part)
            n_tokens += len(part[-1])
        if not buffered:
            return
        doc_ids, lengths, packed = zip(*buffered)
        name = f"shards/{uuid4().hex}.s8b"
        fs.create_dir(f"{base_dir}/shards")
        with fs.open_output_stream(f"{base_dir}/{name}") as stream:
            doc_offsets = sizes_to_offsets(np.concatenate(lengths))
            stream.write(serialize_shard(doc_offsets, simple8b.concatenate(packed)))
        doc_id_list = pa.ListArray.from_arrays(
            [0, len(doc_offsets) - 1], pa.concat_arrays(doc_ids)
        )
        yield pa.record_batch(
            {
                "file": [name],
                "number": [shard_index],
                "n_tokens": [n_tokens],
                "ids": doc_id_list,
            }
        )


def _read(spark: SparkSession, path: str, id_column: str, with_ids: bool) -> DataFrame:
    manifest = spark.read.parquet(f"{path}/manifest")
    columns = (
        "start long, n_tokens long, ids_crc32 long"
        + ", token_ids array<long>" * with_ids
    )
    schema = StructType().add("id", manifest.schema["ids"].dataType.elementType)
    schema = StructType([*schema, *StructType.fromDDL(columns)])
    read = partial(_read_shards, SharedPath(spark, path).uri(), with_ids)
    repartitioned = manifest.repartition(max(manifest.count(), 1), "file")
    return repartitioned.mapInArrow(read, schema).withColumnRenamed("id", id_column)


def _read_shards(
    uri: str, with_ids: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_dir = _resolve_filesystem(uri)
    for batch in batches:
        for name, start, doc_ids in zip(batch["file"], batch["start"], batch["ids"]):
            with fs.open_input_stream(f"{base_dir}/{name}") as stream:
                doc_offsets, packed = parse_shard(stream.readall())
            for begin, end in bounded_ranges(doc_offsets, TOKEN_BATCH_SIZE):
                tokens = simple8b.unpack(
                    packed, doc_offsets[begin], doc_offsets[end]
                ).astype("<u4")
                offsets = doc_offsets[begin : end + 1] - doc_offsets[begin]
                columns = {
                    "id": doc_ids.values[begin:end],
                    "start": doc_offsets[begin:end] + start.as_py(),
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(tokens[a:b]) for a, b in pairwise(offsets)
                    ],
                }
                if with_ids:
                    list_arrays = offsets.astype(np.int32), tokens.astype(np.int64)
                    columns["token_ids"] = pa.ListArray.from_arrays(*list_arrays)
                yield pa.record_batch(columns)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
