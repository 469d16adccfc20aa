"""Quality classifier: regularised quadratic discriminant analysis (QDA) on document-level style features.

High-quality prose forms a compact cluster in feature space, with low-quality text scattered around it in many
directions. A quadratic decision boundary can enclose that cluster, whereas a linear one can't.
"""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.files import Folder
from escheat.llm.discriminant import Discriminant, Gaussian, Shrinkage, fit_discriminant
from escheat.llm.frames import PassthroughColumns
from escheat.llm.style_features import FEATURES, style_features
from escheat.operators.joins import skew_join
from escheat.scratch import materialize

_MODEL_FILE = "discriminant.json"
_SATURATION_LOG_ODDS = 12


def add_style_features(docs: DataFrame) -> DataFrame:
    """Add ``style``, the feature vector of the full ``text``. Null text is treated as empty.

    This is the only step that reads ``text``. Materialize the result without that column to train and score from a
    single scan.
    """
    passthrough = PassthroughColumns(docs)
    return passthrough.restore(
        passthrough.rows.withColumn("style", style_features(passthrough["text"])),
        "style",
    )


def train_quality_model(doc_features: DataFrame, labels: DataFrame) -> Discriminant:
    """Train on the ``style`` of every document whose ``doc_id`` has a ``quality`` label of 0 or 1, without sampling.

    Null ids and other label values are ignored. Labels are deduplicated but documents are not, and a document with
    both labels counts toward both classes. Unless both classes are present, the model predicts the smoothed positive
    rate for every document.
    """
    doc_columns = PassthroughColumns(doc_features)
    label_columns = PassthroughColumns(labels)
    doc_labels = label_columns.rows.select(
        label_columns["doc_id"].alias("doc_id"),
        label_columns["quality"].cast("int").alias("label"),
    )
    points = doc_columns.rows.select(
        doc_columns["doc_id"].alias("doc_id"), doc_columns["style"].alias("features")
    )
    examples = skew_join(
        points, doc_labels.filter("label IN (0, 1)").distinct(), ["doc_id"]
    )
    return fit_discriminant(materialize(examples.drop("doc_id")), len(FEATURES))


def score_quality(doc_features: DataFrame, model: Discriminant) -> DataFrame:
    """Add the ``log_odds`` that a document is high quality, and the corresponding ``quality`` score from 0 to 1.

    Scores depend only on ``style``, so identical texts get identical scores. Extreme log odds are compressed
    logarithmically before the sigmoid, so that ``quality`` preserves their order instead of saturating at 0 or 1.
    """
    passthrough = PassthroughColumns(doc_features)
    magnitude = F.abs("log_odds")
    compressed = F.when(
        magnitude > _SATURATION_LOG_ODDS,
        _SATURATION_LOG_ODDS + F.log1p(magnitude - _SATURATION_LOG_ODDS),
    ).otherwise(magnitude)
    scored = passthrough.rows.withColumn(
        "log_odds", model.log_odds_of(passthrough["style"])
    )
    scored = scored.withColumn(
        "quality", 1 / (1 + F.exp(-F.signum("log_odds") * compressed))
    )
    return passthrough.restore(scored, "log_odds", "quality")


def save_quality_model(spark: SparkSession, model: Discriminant, path: str) -> None:
    """Save a model and its Cholesky factors as a single JSON file. ``path`` must not already contain a model."""
    payload = {"features": FEATURES, **asdict(model)}
    Folder(spark, path).create_text(
        _MODEL_FILE, json.dumps(payload, default=np.ndarray.tolist)
    )


def load_quality_model(spark: SparkSession, path: str) -> Discriminant:
    """Load a saved model. Raises ``ValueError`` if its features differ from the current ``FEATURES``."""
    payload = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
    if tuple(payload["features"]) != FEATURES:
        raise ValueError(f"the model in {path} was trained on other features")
    classes = tuple(
        Gaussian(
            np.array(params["mean"]),
            np.array(params["inverse_factor"]),
            params["log_prior"],
        )
        for params in payload["classes"]
    )
    return Discriminant(classes, payload["prior"], Shrinkage(**payload["shrinkage"]))
