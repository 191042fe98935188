"""The message classifier: analyzer, TF-IDF and forest, saved and loaded as a single model."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.labels import display_name
from tocsin.functions.metrics import safe_divide
from tocsin.functions.text import Tokenizer
from tocsin.ml.features import FeatureSettings, Vectorizer
from tocsin.ml.forest import Forest, ForestSettings, grow_forest
from tocsin.ml.forest.model import ForestLayout, ForestVariant
from tocsin.ml.training_set import TrainingSet
from tocsin.operators.analyzer import TOKENIZERS, Analyzer
from tocsin.operators.labels import label_indices, names_literal
from tocsin.sources.scratch import ScratchTable, materialize
from tocsin.sources.store import Store

# A label is predicted when its share of the forest's vote exceeds this threshold.
DECISION_THRESHOLD = 0.5

# Key in a message store's notes that references the model version its label dictionary belongs to.
LIVE_MODEL = "live_model"


@dataclass(frozen=True)
class ModelSettings:
    """The hyperparameters that determine the model fitted on a given training set."""

    features: FeatureSettings = FeatureSettings()
    forest: ForestSettings = ForestSettings()


DEFAULT_SETTINGS = ModelSettings()


@dataclass
class Classifier:
    """A fitted model that applies the same text analysis at inference as in training.

    The scoring methods preserve all input columns except the text.
    """

    labels: list[str]
    analyzer: Analyzer
    vectorizer: Vectorizer
    forest: Forest

    @classmethod
    def fit(cls, data: TrainingSet, settings: ModelSettings = DEFAULT_SETTINGS) -> Self:
        """Fit the vocabulary, its weights and the forest using only the examples in ``data``."""
        vectorizer = Vectorizer.fit(data.examples, settings.features)
        return cls.fit_forest(data, vectorizer, settings.forest)

    @classmethod
    def fit_forest(
        cls, data: TrainingSet, vectorizer: Vectorizer, settings: ForestSettings
    ) -> Self:
        """Fit the forest on features from an already fitted vectorizer."""
        n_labels = len(data.labels)
        n_terms = vectorizer.vocabulary.count()
        indices = label_indices(F.col("labels"), data.labels).alias("labels")
        vectors = ScratchTable(
            vectorizer.transform(data.examples.select("id", indices, "terms"))
        )
        forest = grow_forest(
            vectors.rows, n_labels, n_terms, settings, vectorizer.vocabulary
        )
        vectors.release()
        return cls(data.labels, data.analyzer, vectorizer, forest)

    def score_terms(self, documents: DataFrame) -> DataFrame:
        """Replace analyzed ``terms`` with ``scores``, one probability per entry in ``labels``."""
        return self.forest.score(self.vectorizer.transform(documents))

    def score(self, texts: DataFrame, text_column: str) -> DataFrame:
        """Replace ``text_column`` with ``scores``. Null text is scored as empty text."""
        return self.score_terms(self.analyzer.analyze(texts, text_column))

    def predict_terms(self, documents: DataFrame) -> DataFrame:
        """Replace analyzed ``terms`` with ``predicted``, the predicted label names."""
        return self._decide(self.score_terms(documents))

    def predict(self, texts: DataFrame, text_column: str) -> DataFrame:
        """Replace ``text_column`` with ``predicted``, the predicted label names."""
        return self._decide(self.score(texts, text_column))

    def explain(self, texts: DataFrame, text_column: str) -> DataFrame:
        """Return each term's contribution to the ``score`` of each label predicted for a text.

        There is one row per text, ``category_name`` and distinct ``term``. Its ``contribution`` is
        0 if no split on the text's decision paths uses the term. An extra row with a null term
        covers all terms absent from the text. Contributions sum to ``score`` minus ``base_score``.
        An n-gram that appears in several feature branches gets one row per branch.
        """
        documents = self.vectorizer.name_grams(
            self.analyzer.analyze(texts, text_column)
        )
        vectors = self.vectorizer.transform(documents)
        scored = self.forest.score(
            vectors.withColumn("_vector", F.struct("terms", "levels"))
        )
        predicted = F.transform(
            "scores", lambda score, i: F.when(score > DECISION_THRESHOLD, i)
        )
        labeled = scored.select(
            "*", "_vector.*", F.array_compact(predicted).alias("labels")
        )
        attributions = self.forest.credit(
            labeled.drop("_vector").where(F.size("labels") > 0)
        )

        passthrough_columns = texts.drop(text_column).columns
        score = F.get("scores", "_label")
        present_total = F.aggregate("_credits", F.lit(0.0), lambda acc, x: acc + x)
        terms = F.concat(F.array(F.lit(None)), "known_grams", "unknown_grams")
        contributions = F.concat(
            F.array(score - F.col("base_score") - present_total), "_credits"
        )
        by_label = F.inline(F.arrays_zip("labels", "bases", "credits"))
        return (
            attributions.select("*", by_label.alias("_label", "base_score", "_credits"))
            .select(
                *passthrough_columns,
                F.get(names_literal(self.labels), "_label").alias("category_name"),
                F.inline(F.arrays_zip(terms, contributions)).alias(
                    "term", "contribution"
                ),
                "base_score",
                score.alias("score"),
            )
            .fillna(0.0, "contribution")
        )

    def outcomes(
        self, data: TrainingSet, variants: Sequence[ForestVariant] | None = None
    ) -> DataFrame:
        """Return ``id``, ``truth`` and ``predicted`` for analyzed examples, ready for evaluation.

        If forest ``variants`` are given, there is one row per example and ``variant``.
        """
        examples = data.examples.select("id", F.col("labels").alias("truth"), "terms")
        if variants is None:
            return self._decide(self.score_terms(examples))
        vectors = self.vectorizer.transform(examples)
        return self._decide(self.forest.score_variants(vectors, variants))

    def label_scores(self, data: TrainingSet) -> DataFrame:
        """Return the ``score`` and the ``actual`` and ``predicted`` flags per example and label."""
        scores = self.by_label(
            self.score_terms(data.examples.select("id", "labels", "terms"))
        )
        actual = (
            F.array_contains("labels", F.col("category_name"))
            .cast("int")
            .alias("actual")
        )
        return scores.select("id", "category_name", actual, "score", "predicted")

    def by_label(self, scored: DataFrame) -> DataFrame:
        """Explode ``scores`` to a row per label with its names, ``score`` and ``predicted`` flag."""
        return (
            scored.select("*", F.posexplode("scores").alias("_label", "score"))
            .withColumns(
                {
                    "category_name": F.get(names_literal(self.labels), "_label"),
                    "display_name": F.get(names_literal(self._display_names), "_label"),
                    "predicted": (F.col("score") > DECISION_THRESHOLD).cast("int"),
                }
            )
            .drop("scores", "_label")
        )

    def dictionary(self) -> DataFrame:
        """Return the model's labels with the schema of the ``categories_labels`` table."""
        return self._spark.tvf.posexplode(names_literal(self.labels)).select(
            F.col("col").alias("category_name"),
            (F.col("pos") + 1).cast("long").alias("id"),
            display_name(F.col("col")).alias("display_name"),
        )

    def importances(self) -> DataFrame:
        """Return the normalized Gini importance of each ``term`` used in a split."""
        gains = materialize(self.forest.gains())
        total_gain = float(gains.agg(F.sum("gain")).first()[0] or 0)
        importance = safe_divide(F.col("gain").cast("double"), F.lit(total_gain))
        term_gains = self.vectorizer.vocabulary.join(gains, "term_index")
        return term_gains.select("term", importance.alias("importance"))

    def save(self, path: str, **reports: DataFrame) -> Store:
        """Commit the model and any ``reports`` as the next version of the store at ``path``."""
        store = Store(self._spark, path)
        model_tables = {
            "rewrites": self.analyzer.rewrites,
            "vocabulary": self.vectorizer.vocabulary,
            "bundles": self.forest.bundles,
            "chains": self.forest.chains,
        }
        tables = {
            name: df for name, df in (reports | model_tables).items() if df is not None
        }
        metadata = {
            "tables": list(tables),
            "labels": self.labels,
            "tokenizer": _tokenizer_name(self.analyzer.tokenizer),
            "features": asdict(self.vectorizer.settings),
            "layout": asdict(self.forest.layout),
        }
        stale_tables = store.notes.get("classifier", {}).get("tables", [])
        return store.commit(
            replace=tables, drop=stale_tables, notes={"classifier": metadata}
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        version: int | None = None,
        tokenizer: Tokenizer | None = None,
    ) -> Self:
        """Load the model saved at ``path``, or the live model if ``path`` is a message store.

        Code is never serialized, so a custom tokenizer must be passed in again.
        """
        store = Store(spark, path, version)
        if LIVE_MODEL in store.notes:
            store = Store(spark, **store.notes[LIVE_MODEL])
        if "classifier" not in store.notes:
            raise FileNotFoundError(f"no saved model in {path}")
        metadata = store.notes["classifier"]
        tokenizer = tokenizer or TOKENIZERS.get(metadata["tokenizer"])
        if tokenizer is None or _tokenizer_name(tokenizer) != metadata["tokenizer"]:
            raise ValueError(
                f"the model in {path} needs the tokenizer {metadata['tokenizer']}"
            )

        def load_table(name: str) -> DataFrame | None:
            return store.table(name) if name in metadata["tables"] else None

        return cls(
            metadata["labels"],
            Analyzer(load_table("rewrites"), tokenizer),
            Vectorizer(
                FeatureSettings(**metadata["features"]), load_table("vocabulary")
            ),
            Forest(
                ForestLayout(**metadata["layout"]),
                load_table("bundles"),
                load_table("chains"),
            ),
        )

    def _decide(self, scored: DataFrame) -> DataFrame:
        """Replace ``scores`` with ``predicted``: labels above the threshold, in dictionary order."""
        labels = names_literal(self.labels)
        names = F.filter(
            labels, lambda _, index: F.get("scores", index) > DECISION_THRESHOLD
        )
        return scored.withColumn("predicted", names).drop("scores")

    @property
    def _spark(self) -> SparkSession:
        return self.forest.bundles.sparkSession

    @cached_property
    def _display_names(self) -> list[str]:
        return [row.display_name for row in self.dictionary().collect()]


def _tokenizer_name(tokenizer: Tokenizer) -> str:
    return getattr(tokenizer, "__name__", type(tokenizer).__name__)
