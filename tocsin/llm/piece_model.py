"""Utilities for locating and inspecting SentencePiece model files."""

import os
from itertools import pairwise, product
from pathlib import Path
from string import punctuation, whitespace

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as schema

# The whitespace marker that SentencePiece uses in place of a space.
MARKER = "\u2581"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("set TOKENIZER_DIR to the folder of the vocabulary files")
    return str(Path(directory) / name)


def parse_model(serialized: bytes):
    """Deserialize the contents of a model file into a ``ModelProto``."""
    return schema.ModelProto.FromString(serialized)


def text_pieces(model) -> list:
    """Return the pieces that can match text, excluding control, byte, unknown and unused pieces."""
    return [
        piece
        for piece in model.pieces
        if piece.type in (piece.NORMAL, piece.USER_DEFINED)
    ]


def safe_split_pairs(model) -> np.ndarray:
    """Return a mask of the byte pairs where text can be split without changing its tokenization.

    The mask applies to text with plain spaces. A split is allowed before ASCII whitespace or
    punctuation, unless a piece spans the pair or both sides could belong to one unknown piece.
    """
    pieces = {piece.piece.replace(MARKER, " ") for piece in text_pieces(model)}
    can_split = np.zeros((256, 256), bool)
    for character in whitespace + punctuation:
        can_split[:, ord(character)] = (
            model.trainer_spec.byte_fallback or character in pieces
        )
    for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
        variants = [" " + MARKER if char == " " else char for char in (left, right)]
        for a, b in product(*variants):
            can_split[a.encode()[-1], b.encode()[0]] = False
    return can_split
