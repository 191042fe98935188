"""Per-text token counts for a unigram tokenizer, computed without materializing the tokens.

An Aho-Corasick automaton finds all vocabulary matches in one pass. The Viterbi recursion over the
matches tracks both the best score and that path's piece count, so no backtracking is needed.
"""

from functools import partial
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tocsin.llm.batches import to_list
from tocsin.llm.frames import TextFunction, map_texts, as_valid_text
from tocsin.llm.piece_model import MARKER, parse_model, safe_split_pairs, text_pieces
from tocsin.llm.words import WordCache, Words

# An unknown character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0
# A user-defined piece scores this much for each byte after its first, which beats any other path.
USER_PIECE_BONUS = 0.1


class UnigramCounter:
    """Counts the pieces in the best segmentation of a normalized text.

    Scores are summed in double precision. Ties go to the path with the longest final piece. A
    character that is not itself a piece may be treated as unknown: it counts once per UTF-8 byte
    with ``byte_fallback``; otherwise consecutive unknown characters count as one piece.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece) - 1, score, 1))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def count(self, text: str) -> int:
        """Return the number of pieces in ``text``."""
        # Matches are ordered by end position, longest first, so only a higher score replaces a path.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown(text)], key=lambda match: match[0]
            )
        best_scores = [0.0] + [float("-inf")] * len(text)
        counts = [0] * len(best_scores)
        unknown_end = None
        for last_index, (lookback, score, n_pieces) in matches:
            start = last_index - lookback
            score += best_scores[start]
            if score > best_scores[last_index + 1]:
                if not n_pieces:
                    n_pieces = start != unknown_end
                    unknown_end = last_index + 1
                best_scores[last_index + 1] = score
                counts[last_index + 1] = counts[start] + n_pieces
        return counts[-1]

    def _unknown(self, text: str) -> list[tuple]:
        return [
            (
                position,
                (0, self._unknown_score, len(character.encode()) * self._byte_fallback),
            )
            for position, character in enumerate(text)
            if character not in self._characters
        ]


def with_token_count(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, using the pieces and scores of a SentencePiece file as a unigram model.

    The file is read on the driver. BOS and EOS tokens are not counted. Null and empty texts have
    zero tokens, duplicate rows get the same count, and empty input gives empty output.
    """
    counter_factory = partial(_make_token_counter, Path(model_path).read_bytes())
    return map_texts(docs, as_valid_text(text_column), counter_factory, "n_tokens long")


def _make_token_counter(serialized: bytes) -> TextFunction:
    model = parse_model(serialized)
    scores = {
        piece.piece.replace(MARKER, " "): _piece_score(piece)
        for piece in text_pieces(model)
    }
    counter = UnigramCounter(scores, model.trainer_spec.byte_fallback)
    cached_count = WordCache(partial(map, counter.count))
    split_pairs = safe_split_pairs(model)
    normalize = sentencepiece.SentencePieceProcessor(model_proto=serialized).normalize

    def count_tokens(texts: pa.Array) -> list:
        normalized = pa.array(
            [normalize(text) for text in to_list(texts)], pa.large_string()
        )
        words = Words.split(pc.replace_substring(normalized, MARKER, " "), split_pairs)
        return [words.sum(cached_count(words.distinct))]

    return count_tokens


def _piece_score(piece) -> float:
    is_user_defined = piece.type == piece.USER_DEFINED
    return (
        USER_PIECE_BONUS * (len(piece.piece.encode()) - 1)
        if is_user_defined
        else piece.score
    )
