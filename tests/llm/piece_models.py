"""Small hand-built SentencePiece models for tests."""

import random
from itertools import product
from pathlib import Path

import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as schema

from tocsin.llm.piece_model import MARKER


def write_model(
    output_dir: Path, model_type: str, byte_fallback: bool, normalizes: bool
) -> str:
    """Write a small-alphabet model with many tied scores; ``c`` only occurs in longer pieces."""
    model = schema.ModelProto()
    if normalizes:
        normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
        model.ParseFromString(normalizer.serialized_model_proto())
    model.normalizer_spec.add_dummy_prefix = (
        model.normalizer_spec.escape_whitespaces
    ) = True
    model.normalizer_spec.remove_extra_whitespaces = normalizes
    model.trainer_spec.MergeFrom(
        schema.TrainerSpec(model_type=model_type, byte_fallback=byte_fallback)
    )
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for token in ("<s>", "</s>"):
        model.pieces.add(piece=token, type="CONTROL")
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type="BYTE")

    rng = random.Random(4)
    ngrams = [
        "".join(chars)
        for size in (2, 3)
        for chars in product(f"ab.{MARKER}", repeat=size)
    ]
    pieces = (
        rng.sample(ngrams, 40)
        + list(f"ab.{MARKER}")
        + ["ac", "cb"] * (model_type == "UNIGRAM")
    )
    for rank, piece in enumerate(pieces):
        score = (
            -rank if model_type == "BPE" else -rng.randint(len(piece), len(piece) + 1)
        )
        model.pieces.add(piece=piece, score=score)
    path = output_dir / "hand_made.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def random_texts(count: int) -> list[str]:
    """Generate short texts mixing in-vocabulary, out-of-vocabulary and unnormalized characters."""
    rng = random.Random(5)
    return [
        "".join(rng.choices("aaabbb..  cxé\nａ", k=rng.randint(0, 30)))
        for _ in range(count)
    ]
