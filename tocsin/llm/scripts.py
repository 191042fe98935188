"""Vectorized Unicode script detection and word segmentation."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tocsin.llm.batches import sizes_to_offsets, run_starts, to_list

# Inclusive code point ranges of each script's Unicode blocks. Letters elsewhere map to ``OTHER``.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER = 0
OTHER = len(SCRIPT_RANGES) + 1
MARK = 255
NUM_SCRIPTS = OTHER + 1


def script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, ``MARK`` or ``NO_LETTER``."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    characters = all_code_points.decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(characters), np.uint8)
    for pattern, category in ((r"\p{L}+", OTHER), (r"\p{M}+", MARK)):
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = category
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            block = table[first : last + 1]
            block[block == OTHER] = script_id
    return table


@dataclass(frozen=True)
class Letters:
    """A batch of lowercased texts, concatenated with a space before each.

    A word is a run of letters in the same script. ``codes`` and ``scripts`` are zero except for
    letters and their combining marks. ``offsets`` holds the start of each text; ``begins`` and
    ``ends`` hold the word boundaries.
    """

    codes: np.ndarray
    scripts: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: np.ndarray) -> "Letters":
        """Segment non-null texts into words using the lookup table from :func:`script_table`."""
        joined = " ".join(["", *to_list(pc.utf8_lower(texts)), ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        scripts = table[codes]
        marks = np.flatnonzero(scripts == MARK)
        first_marks = np.maximum.accumulate(
            marks * run_starts(marks - np.arange(len(marks)))
        )
        scripts[marks] = scripts[first_marks - 1]
        bounds = np.flatnonzero(run_starts(scripts))
        word_runs = np.flatnonzero(scripts[bounds])
        offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        return cls(
            codes * (scripts > 0),
            scripts,
            offsets,
            bounds[word_runs],
            bounds[word_runs + 1],
        )
