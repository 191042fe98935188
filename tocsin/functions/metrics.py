"""Classification metrics computed from true positive, false positive and false negative counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the harmonic mean of precision and recall."""
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def quality_measures(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 expressions keyed by column name."""
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
    }


def smoothed_idf(doc_freq: Column, num_docs: Column | int) -> Column:
    """Compute smoothed inverse document frequency; a term in every document has weight 1."""
    return F.log((1 + num_docs) / (1 + doc_freq)) + 1
