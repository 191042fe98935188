"""A multi-label random forest whose full-depth trees predict all labels jointly.

MLlib's random forest is single-label, limited to depth 30 and stores examples densely, which makes
it a poor fit for sparse multi-label text. This implementation splits large nodes in Spark by
shuffling a few terms at a time (``trunks`` and ``histograms``), finishes small nodes locally within
tasks (``parcels`` and ``grower``), and stores the forest as two tables (``model``). ``fitting``
orchestrates these steps.
"""

from tocsin.ml.forest.fitting import grow_forest
from tocsin.ml.forest.model import Forest
from tocsin.ml.forest.settings import ForestSettings

__all__ = ["Forest", "ForestSettings", "grow_forest"]
