"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output and a data directory. Every stage
except the last returns a documents DataFrame, so each one can also be run independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm import decontamination, language, repeats, simhash
from tocsin.llm.frames import store
from tocsin.llm.queries import encode_documents, read_table
from tocsin.session import spread


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that contain letters and are at least half in one known language.

    The model is trained on documents with a ``lang`` label. If there are none, the result is empty.
    """
    docs = spread(docs)
    return language.fit_language_model(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(
        spread(docs), simhash.SimHash(shingle_words=3, radius=3)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and drop documents that become blank.

    ``n_chars`` is recomputed for modified text. Null text and text without repeats are unchanged.
    """
    packed_df = spread(docs).select(F.struct("*").alias("row"), "text")
    has_repeats = F.size("repeated_spans") > 0
    text = F.col("text")
    updated = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return (
        repeats.remove_repeats(packed_df, repeats.RepeatSettings(length=200))
        .select(
            F.when(~has_repeats, F.col("row"))
            .when(text.rlike(r"\S"), updated)
            .alias("row")
        )
        .select(F.inline(F.array_compact(F.array("row"))))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item."""
    return decontamination.drop_contaminated(
        spread(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode_sentence_pieces(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Encode each document with SentencePiece, check token id parity and decode the ids back."""
    return encode_documents(spread(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        result = store(stage(spark, docs, sf_dir))
        if previous:
            previous.release()
        docs, previous = result.rows, result
    return docs
