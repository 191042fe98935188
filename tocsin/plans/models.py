"""Plans for classifier training, experiments and scoring on the export."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.labels import join_names
from tocsin.jobs import scoring, tables, training
from tocsin.jobs.corrections import apply_corrections
from tocsin.jobs.etl import load_export
from tocsin.ml import experiments, selection
from tocsin.ml.classifier import Classifier, ModelSettings
from tocsin.ml.estimator import MessageClassifier
from tocsin.ml.features import ALL_TERMS
from tocsin.ml.linear import LinearClassifier
from tocsin.ml.training_set import TrainingSet
from tocsin.operators import evaluation, tfidf
from tocsin.operators.labels import (
    collect_label_names,
    distinct_labels,
    labelled_messages,
    training_examples,
)
from tocsin.operators.sampling import with_test_flag
from tocsin.plans.data_folder import DataFolder, scratch_store
from tocsin.sources.scratch import (
    consume_with_cleanup,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tocsin.sources.store import Store


def _with_label_strings(outcomes: DataFrame, *extra_cols: str) -> DataFrame:
    return outcomes.select(
        "id",
        *extra_cols,
        join_names(F.col("truth")).alias("true_labels"),
        join_names(F.col("predicted")).alias("predicted_labels"),
    )


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job; return each example's labels and, if held out, its prediction."""
    data = DataFolder(spark, data_dir)
    run = training.train(data.stored(), new_scratch_path(spark, "model"), data.analyzer)
    return _with_label_strings(run.examples, "is_test")


def text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ``pyspark.ml`` estimator on the test set, using the sentence-aware tokenizer."""
    data = DataFolder(spark, data_dir)
    is_test = F.col("is_test")
    examples = with_test_flag(
        training_examples(data.messages.select("id", "message"), data.categories)
    )
    estimator = MessageClassifier(wordLists=data_dir, tokenizer="treebank_tokens")
    model = estimator.fit(examples.where(~is_test))
    outcomes = model.transform(examples.where(is_test)).select("labels", "prediction")
    labels = model.classifier.dictionary().select(F.col("category_name").alias("label"))
    report = evaluation.label_report(outcomes.toDF("truth", "predicted"), labels)
    return report.withColumnRenamed("label", "category_name")


def multilabel_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on all examples and terms, save and reload it, and score the examples."""
    training_set = DataFolder(spark, data_dir).training_set()
    path = new_scratch_path(spark, "model")
    with scratch_scope(spark):
        Classifier.fit(training_set, ModelSettings(features=ALL_TERMS)).save(path)
    return Classifier.load(spark, path).label_scores(training_set)


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold predictions from five-fold cross-validation."""
    training_set = DataFolder(spark, data_dir).training_set()
    report = training.report_cross_validation(training_set, scratch_store(spark))
    return _with_label_strings(report.table(tables.OUT_OF_FOLD), "fold")


def train_feature_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on separate unigram and bigram feature branches, then predict with the reloaded model."""
    train, test = DataFolder(spark, data_dir).training_set().split()
    path = new_scratch_path(spark, "model")
    features = replace(ALL_TERMS, branches=[(1, 1), (2, 2)])
    Classifier.fit(train, ModelSettings(features)).save(path)
    model = Classifier.load(spark, path)

    def compute_coverage(split: TrainingSet) -> DataFrame:
        examples = split.examples.select("id", F.col("labels").alias("truth"), "terms")
        return model.vectorizer.coverage(
            examples.withColumn("is_test", F.lit(split is test))
        )

    predictions = model.predict_terms(materialize(compute_coverage(test)))
    outcomes = predictions.unionByName(
        compute_coverage(train).drop("terms"), allowMissingColumns=True
    )
    coverage_cols = {"known_terms": F.col("known")[0], "known_pairs": F.col("known")[1]}
    return _with_label_strings(
        outcomes.withColumns(coverage_cols), "is_test", *coverage_cols
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the 18 candidates of the full grid, then refit and save the best."""
    train, _ = DataFolder(spark, data_dir).training_set().split()
    search = selection.grid_search(train, selection.FULL_GRID)
    best_model = Classifier.fit(train, search.best)
    return best_model.save(
        new_scratch_path(spark, "model"), candidates=search.candidates
    ).table("candidates")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for models fitted on 10, 25, 50 and 100 percent of the training set."""
    return experiments.learning_curve(
        *DataFolder(spark, data_dir).training_set().split()
    )


def genre_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each large genre in turn and evaluate a model trained on all other genres."""
    return experiments.genre_holdout(DataFolder(spark, data_dir).training_set())


def doubtful_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels to re-annotate because a confident out-of-sample prediction contradicts them."""
    dataset = consume_with_cleanup(
        spark, DataFolder(spark, data_dir).training_set, TrainingSet.shuffled
    )
    return experiments.doubtful_labels(dataset)


def term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's impurity-based feature importance for every term in the examples."""
    training_set = DataFolder(spark, data_dir).training_set()
    importances = Classifier.fit(training_set).importances()
    return (
        tfidf.doc_freqs(training_set.examples)
        .join(importances, "term", "left")
        .fillna(0.0, "importance")
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply label corrections, compare models trained with and without them, and promote one."""
    data = DataFolder(spark, data_dir)
    store = apply_corrections(data.stored(), data.read("label_corrections"))
    return training.retrain_and_promote(
        store, new_scratch_path(spark, "models"), data.analyzer
    )


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a trained model and read back its vocabulary and term weights as a plain table."""
    model_store = Store(spark, DataFolder(spark, data_dir).saved_model())
    return model_store.table("vocabulary").drop("branch")


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a saved model and predict labels for every stored message."""
    data = DataFolder(spark, data_dir)
    classifier = Classifier.load(spark, data.saved_model())
    predictions = classifier.predict(data.messages.select("id", "message"), "message")
    return predictions.select(
        "id", join_names(F.col("predicted")).alias("predicted_labels")
    )


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify requests with the saved model, returning one flag per request and label name."""
    data = DataFolder(spark, data_dir)
    requests = data.read("classify_requests")
    output_store = scratch_store(spark)
    return scoring.classify(data.saved_model(), requests, output_store).table(
        tables.PREDICTIONS
    )


def triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring requests for each label."""
    data = DataFolder(spark, data_dir)
    return scoring.triage_queues(data.saved_model(), data.read("classify_requests"))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's contribution to the score of every label predicted for a request."""
    data = DataFolder(spark, data_dir)
    return scoring.explanations(data.saved_model(), data.read("classify_requests"))


def backfill_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels for all stored messages, backfilling unannotated ones with predictions."""
    data = DataFolder(spark, data_dir)
    # Train first so that its scratch tables are deleted before the export takes up space.
    model_path = data.saved_model()
    store = load_export(scratch_store(spark), *data.export())
    return scoring.backfill_labels(store, model_path).table(tables.MESSAGE_LABELS)


def linear_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict label probabilities for every request using L2-regularized logistic regression."""
    data = DataFolder(spark, data_dir)
    # IDF weights use all messages, labelled or not, so materialize the corpus to analyze it only once.
    corpus = materialize(data.corpus())
    categories = materialize(data.categories)
    label_names = collect_label_names(distinct_labels(data.messages, categories))
    training_set = TrainingSet(
        materialize(labelled_messages(corpus, categories)), label_names, data.analyzer
    )
    model = LinearClassifier.fit(training_set, materialize(tfidf.idf_weights(corpus)))
    return model.probabilities(data.analyzer.analyze(data.requests(), "query_text"))
