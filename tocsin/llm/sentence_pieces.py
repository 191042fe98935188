"""SentencePiece encoding and decoding backed by the ``tokenizers`` library.

The model's protobuf is converted into a normalizer, a whitespace marker, a unigram or BPE model
with byte fallback, and a decoder. Encoding checks every text for parity with the ``sentencepiece``
library and for a lossless round trip, so an inexact conversion is visible in the output.
"""

import os
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from tocsin.llm.batches import bounded_ranges, sizes_to_offsets, to_list
from tocsin.llm.frames import TextFunction, map_texts, as_valid_text
from tocsin.llm.piece_model import MARKER, parse_model, safe_split_pairs, text_pieces
from tocsin.llm.words import WordCache, Words

IDS_PER_BATCH = 1 << 17


class PieceCodec:
    """A SentencePiece encoder and decoder built from ``tokenizers`` components."""

    def __init__(self, serialized: bytes):
        model = parse_model(serialized)
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(
                "models that put the space marker after words are not supported"
            )
        self._prefix = " " * model.normalizer_spec.add_dummy_prefix
        self._normalizer = _normalizer(model.normalizer_spec)
        self._encoder = Tokenizer(_segmenter(model))
        if model.trainer_spec.model_type == model.trainer_spec.BPE:
            self._encoder.add_tokens(
                [p.piece for p in model.pieces if p.type == p.USER_DEFINED]
            )
        self._decoder = _decoder(model)
        self.cuts = safe_split_pairs(model)

    def normalize(self, text: str) -> str:
        """Apply the model's normalization, using plain spaces instead of whitespace markers."""
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return text and self._prefix + text.replace(MARKER, " ")

    def encode(self, words: list[str]) -> list[list[int]]:
        """Encode normalized texts, or their segments between safe split points, as token ids."""
        escaped = [word.replace(" ", MARKER) for word in words]
        return [encoding.ids for encoding in self._encoder.encode_batch_fast(escaped)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
        """Decode a flat array of token ids, delimited by ``offsets``, into texts."""
        for begin, end in bounded_ranges(offsets, IDS_PER_BATCH):
            sequences = [
                ids[offsets[i] : offsets[i + 1]].tolist() for i in range(begin, end)
            ]
            for text in self._decoder.decode_batch(
                sequences, skip_special_tokens=False
            ):
                yield text.removeprefix(self._prefix)


def encode(
    docs: DataFrame,
    model_path: str,
    text_column: str = "text",
    verify: bool = True,
    threads: int | None = None,
) -> DataFrame:
    """Add ``token_ids``, without BOS or EOS tokens, and two verification flags if ``verify``.

    ``matches_sentencepiece`` is true if the ``sentencepiece`` library produces the same ids.
    ``round_trips`` is true if the ids decode to the original text, which a lossy normalizer or a
    literal U+2581 prevents.

    Control strings such as ``</s>`` are treated as ordinary text. Null and empty texts have no ids,
    duplicate rows get identical ids, and empty input produces empty output. The model file is read
    on the submitting machine. Batches run on ``threads`` threads, by default one per task CPU.
    """
    flag_fields = ", matches_sentencepiece boolean, round_trips boolean" * verify
    encoder_factory = partial(
        _make_encoder, Path(model_path).read_bytes(), verify, threads
    )
    return map_texts(
        docs,
        as_valid_text(text_column),
        encoder_factory,
        f"token_ids array<int>{flag_fields}",
    )


def decode(
    df: DataFrame,
    model_path: str,
    ids_column: str = "token_ids",
    text_column: str = "text",
    threads: int | None = None,
) -> DataFrame:
    """Decode each row's token ids into ``text_column``.

    Control, null and out-of-vocabulary ids are skipped. A null array is treated as empty.
    """
    serialized = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _configure_thread_pool(threads)
        codec = PieceCodec(serialized)
        for batch in batches:
            offsets = sizes_to_offsets(pc.list_value_length(batch).to_numpy())
            yield pa.array(
                codec.decode(batch.flatten().to_numpy(), offsets), pa.string()
            )

    vocab_size = len(parse_model(serialized).pieces)
    valid_ids = F.filter(
        ids_column, lambda token: (token >= 0) & (token < vocab_size)
    ).cast("array<int>")
    return df.withColumn(text_column, decode_batches(F.coalesce(valid_ids, F.array())))


class _ParityCheck:
    """An encoder wrapper that records words whose ids differ from those of ``sentencepiece``."""

    def __init__(self, serialized: bytes, codec: PieceCodec):
        model = parse_model(serialized)
        model.normalizer_spec.precompiled_charsmap = b""
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self._segmenter = sentencepiece.SentencePieceProcessor(
            model_proto=model.SerializeToString()
        )
        self._normalize = sentencepiece.SentencePieceProcessor(
            model_proto=serialized
        ).normalize
        self._codec = codec
        self._differing = set()

    def encode(self, words: list[str]) -> list[list[int]]:
        """Return the converted model's token ids and record any mismatches."""
        actual = self._codec.encode(words)
        expected = self._segmenter.encode(words, num_threads=1)
        if actual != expected:
            self._differing.update(
                word for word, a, b in zip(words, actual, expected) if a != b
            )
        return actual

    def agrees(
        self, texts: list[str], normalized: list[str], words: Words
    ) -> np.ndarray:
        """Return a mask of the texts that both libraries normalize and encode identically."""
        expected = (self._normalize(text).replace(MARKER, " ") for text in texts)
        matches = np.array([a == b for a, b in zip(normalized, expected)])
        if self._differing:
            matches &= (
                words.sum([word in self._differing for word in words.distinct]) == 0
            )
        return matches


def _make_encoder(serialized: bytes, verify: bool, threads: int | None) -> TextFunction:
    _configure_thread_pool(threads)
    codec = PieceCodec(serialized)
    parity_check = _ParityCheck(serialized, codec) if verify else None
    encoder = parity_check or codec
    id_cache = WordCache(
        lambda words: [array("I", ids).tobytes() for ids in encoder.encode(words)]
    )

    def encode_texts(batch: pa.Array) -> list:
        texts = to_list(batch)
        normalized = [codec.normalize(text) for text in texts]
        words = Words.split(pa.array(normalized, pa.large_string()), codec.cuts)
        ids, offsets = words.join_ids(id_cache(words.distinct))
        columns = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))
        ]
        if parity_check:
            round_trips = [a == b for a, b in zip(texts, codec.decode(ids, offsets))]
            columns += [parity_check.agrees(texts, normalized, words), round_trips]
        return columns

    return encode_texts


def _configure_thread_pool(threads: int | None) -> None:
    """Set the size of the ``tokenizers`` thread pool, created once per process on first use."""
    threads = threads or TaskContext.get().cpus()
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(threads)


def _normalizer(spec) -> normalizers.Normalizer | None:
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {MARKER}]+\z"), ""))
    return normalizers.Sequence(steps) if steps else None


def _segmenter(model) -> models.Model:
    """Build a unigram model, or a BPE model with merges ranked by descending piece score."""
    spec = model.trainer_spec
    matchable = text_pieces(model)
    text_vocab = {piece.piece for piece in matchable}
    unk_id = next(
        i for i, piece in enumerate(model.pieces) if piece.type == piece.UNKNOWN
    )
    if spec.model_type == spec.UNIGRAM:
        # ``tokenizers`` can match any piece, so score non-text pieces below any other segmentation.
        max_piece_length = max(len(piece.piece) for piece in model.pieces)
        penalty = (min(piece.score for piece in matchable) - 1) * max_piece_length
        scores = [
            (p.piece, p.score if p.piece in text_vocab else penalty)
            for p in model.pieces
        ]
        return models.Unigram(scores, unk_id, spec.byte_fallback)
    if spec.model_type != spec.BPE:
        raise ValueError("only unigram and BPE models are supported")
    merges = [
        (piece.piece[:split], piece.piece[split:])
        for piece in sorted(matchable, key=lambda piece: -piece.score)
        for split in range(1, len(piece.piece))
        if piece.piece[:split] in text_vocab and piece.piece[split:] in text_vocab
    ]
    return models.BPE(
        {piece.piece: i for i, piece in enumerate(model.pieces)},
        merges,
        cache_capacity=0,
        unk_token=model.pieces[unk_id].piece,
        fuse_unk=True,
        byte_fallback=spec.byte_fallback,
    )


def _decoder(model) -> Tokenizer:
    """Build a decoder that maps each token id directly to its surface form, minus control ids."""
    surface_to_id = {
        (
            model.trainer_spec.unk_surface
            if p.type == p.UNKNOWN
            else p.piece.replace(MARKER, " ")
        ): i
        for i, p in enumerate(model.pieces)
        if p.type != p.CONTROL
    }
    tokenizer = Tokenizer(models.WordLevel(surface_to_id))
    tokenizer.decoder = decoders.Sequence([decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer
