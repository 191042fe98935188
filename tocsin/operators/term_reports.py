"""Term reports: label associations, out-of-vocabulary rates and training/serving skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.arrays import tally
from tocsin.functions.metrics import safe_divide
from tocsin.operators.analyzer import Analyzer
from tocsin.operators.joins import lookup_join
from tocsin.operators.ranking import top_per_group
from tocsin.sources.scratch import materialize

TERMS_PER_LABEL = 20


def top_terms_by_chi_square(
    examples: DataFrame, limit: int = TERMS_PER_LABEL
) -> DataFrame:
    """Return the top positively associated terms for each label, ranked by chi-square.

    Each row of ``examples`` must have ``terms`` and a non-empty array of distinct ``labels``.
    """
    examples = materialize(
        examples.select(F.array_distinct("terms").alias("terms"), "labels")
    )
    n = examples.count()
    by_label = examples.select(
        "terms", F.posexplode("labels").alias("index", "category_name")
    )
    label_totals = by_label.groupBy("category_name").agg(
        F.count("*").alias("with_label")
    )
    # Every example has exactly one first label, so the same aggregation yields the term totals.
    # Each window partition then has at most one row per label, however frequent the term is.
    cooccurrences = (
        by_label.select("index", "category_name", F.explode("terms").alias("term"))
        .groupBy("category_name", "term")
        .agg(
            F.count("*").alias("messages_both"),
            F.count_if(F.col("index") == 0).alias("firsts"),
        )
        .withColumn("with_term", F.sum("firsts").over(Window.partitionBy("term")))
    )
    n_both, n_term, n_label = (
        F.col(name).cast("decimal(18,0)")
        for name in ("messages_both", "with_term", "with_label")
    )
    deviation = (n_both * n - n_term * n_label).cast("double")
    # Compute the term-dependent factor with a single division so rounding does not break ties.
    term_score = deviation * deviation / (n_term * (n - n_term)).cast("double")
    chi_square = term_score * (n / (n_label * (n - n_label)).cast("double"))
    scored = lookup_join(cooccurrences, label_totals, ["category_name"]).where(
        deviation > 0
    )
    top_terms = top_per_group(
        scored, ["category_name"], [term_score.desc(), "term"], limit, "term_no"
    )
    return top_terms.select(
        "category_name",
        "term_no",
        "term",
        "messages_both",
        chi_square.alias("chi_square"),
    )


def unknown_term_rates(
    documents: DataFrame, vocabulary: DataFrame, key: str, period: str
) -> DataFrame:
    """Compute out-of-vocabulary statistics for the documents' ``terms`` per ``period``."""
    counts = documents.select(
        key, period, F.inline_outer(tally(F.col("terms"))).alias("term", "occurrences")
    )
    known_terms = vocabulary.select("term", F.lit(True).alias("is_known"))
    is_unknown = F.col("term").isNotNull() & F.col("is_known").isNull()
    per_document = materialize(
        lookup_join(counts, known_terms, ["term"], "left")
        .groupBy(key, period)
        .agg(
            F.zeroifnull(F.sum("occurrences")).alias("n_terms"),
            F.zeroifnull(F.sum(F.when(is_unknown, F.col("occurrences")))).alias(
                "unknown_terms"
            ),
            F.collect_list(F.when(is_unknown, F.struct("term", "occurrences"))).alias(
                "unknown"
            ),
        )
    )
    totals = per_document.groupBy(period).agg(
        F.count("*").alias("documents"),
        F.sum("n_terms").alias("n_terms"),
        F.sum("unknown_terms").alias("unknown_terms"),
        safe_divide(F.sum("unknown_terms"), F.sum("n_terms")).alias("unknown_share"),
        F.count_if(F.col("n_terms") == F.col("unknown_terms")).alias("empty_vectors"),
    )
    top_unknown = (
        per_document.select(period, F.inline("unknown"))
        .groupBy(period, "term")
        .agg(F.sum("occurrences").alias("occurrences"))
        .groupBy(period)
        .agg(
            F.min_by("term", F.struct(-F.col("occurrences"), "term")).alias(
                "top_unknown"
            )
        )
    )
    return totals.join(top_unknown, period, "left")


def compare_analyzers(
    df: DataFrame,
    text_col: str,
    training: Analyzer,
    serving: Analyzer,
    vocabulary: DataFrame,
) -> DataFrame:
    """Return each text's in-vocabulary terms whose counts differ between two analyzers.

    The analyzers must share a tokenizer. Counts are compared within each row, so only the
    differences are exploded.
    """
    key_cols = df.drop(text_col).columns
    tokens = training.tokenize(df, text_col).withColumn("served", F.col("terms"))
    analyzed = serving.rewrite(training.rewrite(tokens, "terms"), "served")
    counts = F.map_zip_with(
        F.map_from_entries(tally(F.col("terms"))),
        F.map_from_entries(tally(F.col("served"))),
        lambda _, training_count, serving_count: F.struct(
            F.zeroifnull(training_count).alias("training_count"),
            F.zeroifnull(serving_count).alias("serving_count"),
        ),
    )
    mismatches = F.map_filter(
        counts, lambda _, v: v["training_count"] != v["serving_count"]
    )
    exploded = analyzed.select(*key_cols, F.explode(mismatches).alias("term", "counts"))
    in_vocabulary = lookup_join(
        exploded, vocabulary.select("term"), ["term"], "left_semi"
    )
    return in_vocabulary.select(*key_cols, "term", "counts.*")
