"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm import (
    decontamination,
    embedding_dedup,
    language,
    quality,
    repeats,
    sentence_pieces,
    simhash,
    token_counts,
    token_files,
)
from tocsin.llm.frames import as_utf8_bytes, store, as_valid_text
from tocsin.llm.piece_model import tokenizer_file
from tocsin.llm.spans import total_span_length
from tocsin.session import spread
from tocsin.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
ENCODING_THREADS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches at a cosine threshold of 0.98, and its group."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    docs = _read_documents(spark, data_dir)
    counts = token_counts.with_token_count(docs, tokenizer_file(PIECE_MODEL))
    return counts.select("doc_id", "n_tokens")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram benchmark overlap: words covered and items matched."""
    benchmark = read_table(spark, data_dir, "benchmark")
    annotated = decontamination.with_contamination(
        _read_documents(spark, data_dir), benchmark
    )
    items = F.sort_array(F.col("leaked_items").cast("array<string>"))
    n_words = F.regexp_count(as_valid_text("text"), F.lit(decontamination.WORD))
    return annotated.select(
        "doc_id",
        n_words.cast("long").alias("n_words"),
        total_span_length(F.col("leaked_spans")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("leaked_spans") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on positive labels with one third held out."""
    held_out = _fold(3) == 1
    positives = read_table(spark, data_dir, "labels").where(
        (F.col("quality") == 1) & ~held_out
    )
    trusted = positives.select("doc_id", F.lit(True).alias("is_trusted")).distinct()
    features_df = quality.with_features(_read_documents(spark, data_dir)).select(
        "doc_id", "features"
    )
    examples = store(features_df.join(trusted, "doc_id", "left")).rows
    model = quality.fit_quality_model(examples, F.col("is_trusted"))
    score = model.probability(F.col("features"))
    return examples.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.lit(model.prior).alias("prior"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, training with one fifth held out."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _fold(5) == 0)
    model = language.fit_language_model(docs.where("NOT held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans"
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, then read them back to verify each document."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer_file(BYTE_TOKENIZER),
        token_files.TokenFormat(END_OF_DOCUMENT),
    )
    return token_files.summarize_token_files(spark, path)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with parity and round-trip checks."""
    return encode_documents(_read_documents(spark, data_dir))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's id, token count, SentencePiece token ids and verification flags."""
    encoded = sentence_pieces.encode(
        docs, tokenizer_file(PIECE_MODEL), threads=ENCODING_THREADS
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "token_ids", "matches_sentencepiece", "round_trips"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings and hash the rest."""
    content = as_utf8_bytes("text")
    spans = F.col("repeated_spans")
    return repeats.with_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.length(content).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(repeats.bytes_outside_spans(content, spans), 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
