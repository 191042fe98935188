"""``pyspark.ml`` wrappers for using the classifier with ``Pipeline``, ``CrossValidator``, etc."""

from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.ml.classifier import Classifier, ModelSettings
from tocsin.ml.features import FeatureSettings
from tocsin.ml.forest import ForestSettings
from tocsin.ml.training_set import TrainingSet
from tocsin.operators.analyzer import TOKENIZERS
from tocsin.sources.word_lists import build_training_analyzer


class MessageClassifierModel(
    Model, HasInputCol, HasPredictionCol, MLReadable, MLWritable
):
    """Model that adds the labels predicted for the text in ``inputCol`` as ``predictionCol``."""

    def __init__(self, classifier: Classifier | None = None):
        super().__init__()
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        texts = dataset.select(
            F.struct("*").alias("row"), F.col(self.getInputCol()).alias("text")
        )
        predictions = self.classifier.predict(texts, "text")
        return predictions.select(
            "row.*", F.col("predicted").alias(self.getPredictionCol())
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params and the classifier's tables."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader[Self]:
        """Return a reader that loads a model saved with :meth:`write`."""
        return _ModelReader(cls)


class MessageClassifier(
    Estimator,
    HasInputCol,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Multi-label estimator trained on text in ``inputCol`` and label name arrays in ``labelCol``."""

    idCol = Param(Params._dummy(), "idCol", "column that tells the examples apart")
    wordLists = Param(
        Params._dummy(), "wordLists", "folder of stop words, lexicon and forms"
    )
    tokenizer = Param(Params._dummy(), "tokenizer", f"one of {', '.join(TOKENIZERS)}")
    maxNgram = Param(Params._dummy(), "maxNgram", "length of the longest n-grams")
    minNgram = Param(Params._dummy(), "minNgram", "length of the shortest n-grams")
    minDocFreq = Param(
        Params._dummy(), "minDocFreq", "fewest examples that must hold a term"
    )
    numTrees = Param(Params._dummy(), "numTrees", "number of trees")
    minSplit = Param(
        Params._dummy(), "minSplit", "fewest examples a node needs to be split"
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(
            idCol="id",
            inputCol="message",
            labelCol="labels",
            wordLists=None,
            tokenizer="word_tokens",
            maxNgram=FeatureSettings.max_ngram,
            minNgram=1,
            minDocFreq=FeatureSettings.min_doc_freq,
            numTrees=ForestSettings.trees,
            minSplit=min(ForestSettings.min_splits),
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> MessageClassifierModel:
        get_param = self.getOrDefault
        tokenizer = TOKENIZERS[get_param("tokenizer")]
        analyzer = build_training_analyzer(
            dataset.sparkSession, get_param("wordLists"), tokenizer
        )
        labelled = dataset.select(
            get_param("idCol"), self.getInputCol(), self.getLabelCol()
        )
        training_set = TrainingSet.of(
            labelled.toDF("id", "message", "labels").dropna(), analyzer
        )
        ngram_range = get_param("minNgram"), get_param("maxNgram")
        settings = ModelSettings(
            FeatureSettings(
                min_doc_freq=get_param("minDocFreq"), branches=[ngram_range]
            ),
            ForestSettings(
                trees=get_param("numTrees"), min_splits=(get_param("minSplit"),)
            ),
        )
        return self._copyValues(
            MessageClassifierModel(Classifier.fit(training_set, settings))
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.classifier.save(f"{path}/classifier")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> MessageClassifierModel:
        model = super().load(path)
        model.classifier = Classifier.load(self.sparkSession, f"{path}/classifier")
        return model
