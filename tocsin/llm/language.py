"""Language identification with span-level labels for mixed-language texts.

A word's script restricts the candidates to languages that use it. Each candidate scores the word by
its character unigrams and trigrams. Viterbi decoding over the words, with a penalty for each
language switch, produces the spans. The language with the most letters is the text's prediction.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.batches import slice_text_batches
from tocsin.llm.frames import (
    unique_column_name,
    map_texts,
    as_valid_text,
    use_small_batches,
)
from tocsin.llm.scripts import NUM_SCRIPTS, Letters, script_table
from tocsin.llm.switching import viterbi_spans

UNDETERMINED = "und"
RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<begin:int,end:int,lang:string>>"

# Maximum number of model weights. With more languages, each gets fewer hash buckets.
MODEL_WEIGHTS = 1 << 23
BUCKET_BITS = range(8, 17)
# Size of a task's scoring batch, measured as bytes of text times the number of languages.
SCORING_BATCH_SIZE = 2 << 20

SMOOTHING = 0.1
# Adjacent trigrams overlap and are not independent, so their log-probabilities are down-weighted.
EVIDENCE_WEIGHT = 0.5
# A language uses a script if at least this fraction of its letters belong to that script.
SCRIPT_SHARE = 0.02
EXCLUDED_SCORE = -1e4


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed features, and the scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray

    def identify(
        self, docs: DataFrame, text_column: str = "text", switch_penalty: float = 12.0
    ) -> DataFrame:
        """Add ``lang_pred``, its ``score`` and ``lang_spans``, with offsets in code points.

        ``score`` is the fraction of letters in spans of the predicted language, weighted by span
        confidence. Null texts and texts without letters get ``und``, score 0 and no spans, as do
        all texts if the model has no languages. Ties are broken by language name. Duplicate rows
        get identical results, and empty input produces empty output.
        """
        predict = partial(_label_texts, self, switch_penalty, script_table())
        slice_bytes = SCORING_BATCH_SIZE // max(len(self.languages), 1)
        return map_texts(
            docs,
            as_valid_text(text_column),
            lambda: predict,
            RESULT_SCHEMA,
            slice_bytes,
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Iterable[str] | None = None,
        min_score: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
        """
        row_column = unique_column_name()
        packed = docs.select(
            F.struct("*").alias(row_column), F.col(text_column).alias("text")
        )
        allowed_languages = list(self.languages if languages is None else languages)
        should_keep = F.col("lang_pred").isin(allowed_languages) & (
            F.col("score") >= min_score
        )
        return self.identify(packed).where(should_keep).select(f"{row_column}.*")


def fit_language_model(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Fit a model from the feature counts of labelled texts, omitting languages with no letters."""
    labelled = docs.select(
        F.col(language_column).cast("string").alias("lang"),
        as_valid_text(text_column).alias("text"),
    ).where("lang IS NOT NULL")
    max_languages = MODEL_WEIGHTS >> BUCKET_BITS[0]
    names = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(names) > max_languages:
        raise ValueError(
            f"{language_column} has over {max_languages} values, more than there are languages"
        )
    bits = max(n for n in BUCKET_BITS if len(names) << n <= MODEL_WEIGHTS)

    use_small_batches(docs.sparkSession)
    count = partial(_count_features, names, bits, script_table())
    totals = (
        labelled.mapInArrow(count, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
        .toArrow()
    )
    counts = np.zeros((len(names), NUM_SCRIPTS + (1 << bits)))
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    script_counts = counts[observed, :NUM_SCRIPTS]
    feature_counts = counts[observed, NUM_SCRIPTS:]

    # Smooth towards the cross-language mean so unseen features don't favour low-resource languages.
    frequencies = feature_counts / feature_counts.sum(axis=1, keepdims=True)
    background = frequencies.sum(axis=0) / max(len(observed), 1) + 1 / (1 << bits)
    weights = EVIDENCE_WEIGHT * np.log(frequencies / background + SMOOTHING)
    weights[:, 0] = 0
    uses_script = script_counts >= SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    uses_script |= ~uses_script.any(axis=0)
    return LanguageModel(
        [names[i] for i in observed], weights.astype(np.float32), uses_script
    )


def _hash_features(letters: Letters, bits: int) -> list[np.ndarray]:
    """Return each character's unigram and centred trigram hash buckets (0 for non-letters)."""
    unigrams = letters.codes * np.uint32(0x9E3779B1)
    trigrams = unigrams.copy()
    trigrams[1:-1] ^= (
        letters.codes[:-2] * np.uint32(0x85EBCA6B) + letters.codes[2:] + np.uint32(1)
    )
    trigrams *= (letters.codes > 0) * np.uint32(0xC2B2AE35)
    return [(hashes >> 32 - bits).astype(np.intp) for hashes in (unigrams, trigrams)]


def _count_features(
    names: list[str], bits: int, table: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's letters by script and by hash bucket.

    Each output ``cell`` is a flat index into a count matrix with one row per language.
    """
    counts = defaultdict(lambda: np.zeros(NUM_SCRIPTS + (1 << bits), np.int64))
    for batch in batches:
        lang_ids = pc.index_in(batch["lang"], pa.array(names, pa.string())).to_numpy()
        for lang_id in set(lang_ids.tolist()):
            for texts in slice_text_batches(
                [batch["text"].filter(lang_ids == lang_id)], 1 << 19
            ):
                letters = Letters.of(texts, table)
                lengths = letters.ends - letters.begins
                scripts = letters.scripts[letters.begins]
                counts[lang_id][:NUM_SCRIPTS] += np.bincount(
                    scripts, lengths, NUM_SCRIPTS
                ).astype(np.int64)
                for buckets in _hash_features(letters, bits):
                    counts[lang_id][NUM_SCRIPTS + 1 :] += np.bincount(
                        buckets, minlength=1 << bits
                    )[1:]
    for lang_id, row in counts.items():
        nonzero = np.flatnonzero(row)
        yield pa.record_batch({"cell": lang_id * len(row) + nonzero, "n": row[nonzero]})


def _word_scores(model: LanguageModel, letters: Letters, penalty: float) -> np.ndarray:
    """Return a (language, word) matrix of scores relative to each word's best candidate."""
    unigrams, trigrams = _hash_features(
        letters, model.weights.shape[1].bit_length() - 1
    )
    is_candidate = model.uses_script.take(letters.scripts[letters.begins], axis=1)
    scores = np.full(is_candidate.shape, -np.inf, np.float32)
    for lang_id in np.flatnonzero(is_candidate.any(axis=1)):
        weights = model.weights[lang_id]
        totals = np.add.reduceat(
            weights.take(unigrams) + weights.take(trigrams), letters.begins
        )
        np.copyto(scores[lang_id], totals, where=is_candidate[lang_id])
    # Clip scores so one word in a shared script (e.g. a name or loanword) cannot form its own span.
    relative_scores = np.maximum(scores - scores.max(axis=0), np.float32(-penalty / 2))
    return np.where(is_candidate, relative_scores, np.float32(EXCLUDED_SCORE))


def _label_texts(
    model: LanguageModel, penalty: float, table: np.ndarray, texts: pa.Array
) -> list:
    letters = Letters.of(texts, table)
    if not (model.languages and len(letters.begins)):
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)]
    scores = _word_scores(model, letters, penalty)
    word_offsets = np.searchsorted(letters.begins, letters.offsets)
    starts, labels = viterbi_spans(scores, word_offsets, penalty)

    span_scores = np.add.reduceat(scores, starts, axis=1, dtype=np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=0))
    confidence = odds[labels, np.arange(len(starts))] / odds.sum(axis=0)
    letters_per_span = np.add.reduceat(letters.ends - letters.begins, starts)
    text_indices = np.searchsorted(word_offsets, starts, "right") - 1
    support = np.zeros((len(texts), len(model.languages)))
    np.add.at(support, (text_indices, labels), letters_per_span * confidence)
    letters_per_text = np.bincount(text_indices, letters_per_span, len(texts))

    names = pa.array([*model.languages, UNDETERMINED])
    begins = letters.begins[starts] - letters.offsets[text_indices]
    ends = letters.ends[np.roll(starts, -1) - 1] - letters.offsets[text_indices]
    spans = pa.StructArray.from_arrays(
        [begins.astype(np.int32), ends.astype(np.int32), names.take(labels)],
        ["begin", "end", "lang"],
    )
    return [
        names.take(
            np.where(letters_per_text > 0, support.argmax(axis=1), len(model.languages))
        ),
        np.minimum(support.max(axis=1) / np.maximum(letters_per_text, 1), 1),
        pa.ListArray.from_arrays(
            np.searchsorted(starts, word_offsets).astype(np.int32), spans
        ),
    ]
