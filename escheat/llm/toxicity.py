"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the labels, so a new language needs no word list. A lexicon overfits the rows it was
learned from, so each training row's features are computed out-of-fold, with a lexicon learned from the other folds.
One fold is held out from tree training and used to calibrate the trees' output.
"""

import json
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.files import Folder
from escheat.llm.frames import PassthroughColumns, stratified_sample
from escheat.llm.toxicity_features import (
    GRADES,
    STEM_LENGTHS,
    extract_normalized_words,
    toxicity_features,
)
from escheat.operators.joins import union_all
from escheat.scratch import materialize

N_FOLDS = 5
# Minimum log-likelihood ratio for a term to reach each grade.
GRADE_THRESHOLDS = dict(zip(GRADES, (8, 16, 32)))
_CALIBRATION_FOLD = 0
_CHARS_PER_COUNTING_TASK = 1 << 20
_DIAGONAL_STEPS = 100
_LEXICON_FILE = "lexicon.json"
_ROWS_PER_TRAINING_TASK = 20_000
_TIE_BREAK = 0.001
_GBT_PARAMS = {
    "maxDepth": 3,
    "maxBins": 128,
    "stepSize": 0.2,
    "minWeightFractionPerNode": 0.005,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model. Unless trained on both classes, it has no trees and scores every text as ``prior``."""

    lexicon: Mapping[str, int]
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new folder. The lexicon is written last, so a folder without one is incomplete."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        Folder(spark, path).create_text(
            _LEXICON_FILE, json.dumps({"lexicon": self.lexicon, "prior": self.prior})
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ToxicityModel":
        fields = json.loads(Folder(spark, path).read_text(_LEXICON_FILE))
        if Folder(spark, path).holds("trees"):
            fields["trees"] = GBTClassificationModel.load(f"{path}/trees")
            fields["calibration"] = IsotonicRegressionModel.load(f"{path}/calibration")
        return ToxicityModel(**fields)


def _aggregate_term_frequencies(examples: DataFrame, n_chars: int) -> DataFrame:
    """Return document frequency (``texts``) and term frequency (``uses``, in thousandths) per term, fold and label.

    Term frequency is sublinear: n occurrences in one text count as 1 + ln n, so a single text that repeats a word
    can't make it significant.
    """
    tokenized_df = examples.select(
        "example",
        "fold",
        "label",
        extract_normalized_words(F.col("text")).alias("words"),
    )
    # Spark loses partitioning across a Python UDF. Repartition after it, so per-text counts need no further shuffle.
    partitioned_df = tokenized_df.repartition(
        math.ceil(n_chars / _CHARS_PER_COUNTING_TASK), "example"
    )
    words_df = partitioned_df.withColumn("word", F.explode_outer("words"))
    stems = [
        F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    terms_df = words_df.withColumn("term", F.explode(F.array("word", *stems))).filter(
        "term != ''"
    )
    term_counts_df = terms_df.groupBy("example", "fold", "label", "term").count()
    # Sum integer thousandths so the result is independent of row order and equal scores stay exactly equal.
    term_freq = F.sum(F.floor(1000 * (1 + F.log("count"))))
    return term_counts_df.groupBy("term", "fold", "label").agg(
        F.count("*").alias("texts"), term_freq.alias("uses")
    )


def _log_likelihood_ratio(
    toxic_freq: Column, clean_freq: Column, toxic_doc_freq: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio against ``base_rate`` for terms in several toxic and few clean texts, else 0."""
    toxic_rate = F.try_divide(toxic_freq, toxic_freq + clean_freq)
    llr = toxic_freq * F.log(toxic_rate / base_rate) + F.coalesce(
        clean_freq * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    return F.when(
        (toxic_doc_freq >= 2)
        & (toxic_freq * (1 - base_rate) >= 10 * base_rate * clean_freq),
        llr,
    ).otherwise(0.0)


def _drop_redundant_stems(term_scores: Mapping[str, float]) -> dict[str, float]:
    """Drop stems with the same score as a longer stem, as their extra matches never occur in the labelled data."""
    redundant_stems = {
        shorter_stem
        for stem, score in term_scores.items()
        for shorter_stem in (
            f"{stem[:length]}*" for length in STEM_LENGTHS if length < len(stem) - 1
        )
        if stem.endswith("*") and term_scores.get(shorter_stem) == score
    }
    return {
        term: score
        for term, score in term_scores.items()
        if term not in redundant_stems
    }


def _learn_lexicons(examples: DataFrame) -> list[dict[str, int]]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds."""
    text_length = F.coalesce(F.length("text"), F.lit(0)) + 1
    # Under the null hypothesis, a common term follows the toxic fraction of texts and a rare term that of characters.
    toxic_text_rate, toxic_chars, n_chars = examples.agg(
        F.avg("label"), F.sum(F.col("label") * text_length), F.sum(text_length)
    ).first()
    base_rate = max(toxic_text_rate, toxic_chars / n_chars)

    def sum_out_of_fold(column: str, label: int, excluded_fold: int) -> Column:
        is_included = (F.col("label") == label) & (F.col("fold") != excluded_fold)
        return F.sum(F.when(is_included, F.col(column)).otherwise(0))

    score_columns = {fold: f"without_{fold}" for fold in range(N_FOLDS + 1)}
    score_exprs = [
        _log_likelihood_ratio(
            *(sum_out_of_fold("uses", label, fold) / 1000 for label in (1, 0)),
            sum_out_of_fold("texts", 1, fold),
            base_rate,
        ).alias(name)
        for fold, name in score_columns.items()
    ]
    min_score = min(GRADE_THRESHOLDS.values())
    term_scores_df = (
        _aggregate_term_frequencies(examples, n_chars).groupBy("term").agg(*score_exprs)
    )
    # Only terms that occur in at least two of the sampled toxic texts are collected to the driver.
    significant_rows = term_scores_df.filter(
        F.greatest(*score_columns.values()) >= min_score
    ).collect()

    def build_lexicon(name: str) -> dict[str, int]:
        term_scores = _drop_redundant_stems(
            {
                row.term: row[name]
                for row in sorted(significant_rows)
                if row[name] >= min_score
            }
        )
        return {
            term: sum(score >= threshold for threshold in GRADE_THRESHOLDS.values())
            for term, score in term_scores.items()
        }

    return [build_lexicon(name) for name in score_columns.values()]


def _add_uncalibrated_scores(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "uncalibrated", vector_to_array("probability")[1]
    )


def _fit_calibrator(
    holdout_df: DataFrame, trees: GBTClassificationModel, row_weight: float
) -> IsotonicRegressionModel:
    """Fit the isotonic calibrator. Points on the diagonal regularize it towards the raw score where data is sparse."""
    grid_df = holdout_df.sparkSession.range(_DIAGONAL_STEPS + 1, numPartitions=1)
    diagonal_df = grid_df.select(
        F.col("id") / _DIAGONAL_STEPS, F.col("id") / _DIAGONAL_STEPS, F.lit(row_weight)
    )
    observed_df = _add_uncalibrated_scores(holdout_df, trees).selectExpr(
        "uncalibrated", "double(label) AS label", "weight"
    )
    points_df = observed_df.union(diagonal_df)
    return IsotonicRegression(
        featuresCol="uncalibrated", weightCol="weight", predictionCol="calibrated"
    ).fit(points_df)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Collection[str] = (),
    rows_per_label: int = 5_000,
    n_trees: int = 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``rows_per_label`` labels are sampled per class, and calibration reweights them to the true class
    proportions. The lexicon contains every significant word and stem in that sample, plus any ``known_terms`` at the
    highest grade. Null ids and other labels are ignored, and identical texts with the same label are deduplicated. If
    an id has several texts, the one that sorts first is used.
    """
    known_lexicon = dict.fromkeys(known_terms, GRADES[-1])
    valid_labels_df = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sample_df = F.broadcast(
        stratified_sample(valid_labels_df, "label", rows_per_label, seed)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .groupBy("doc_id", "label", "weight")
    )
    texts = (
        texts.agg(F.min("text").alias("text"))
        .groupBy("text", "label")
        .agg(F.max("weight").alias("weight"))
    )
    fold = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(N_FOLDS))
    examples = materialize(
        texts.withColumns({"example": F.xxhash64("text"), "fold": fold})
    )

    fold_stats = (
        examples.groupBy("fold", "label")
        .agg(F.count("*").alias("rows"), F.sum("weight").alias("weight"))
        .collect()
    )
    prior = (
        sum(row.weight * row.label for row in fold_stats)
        / sum(row.weight for row in fold_stats)
        if fold_stats
        else 0.0
    )
    if len({row.label for row in fold_stats if row.fold != _CALIBRATION_FOLD}) < 2:
        return ToxicityModel(known_lexicon, prior)

    *fold_lexicons, lexicon = [
        learned_lexicon | known_lexicon for learned_lexicon in _learn_lexicons(examples)
    ]
    features_df = union_all(
        examples.filter(F.col("fold") == fold_id).withColumn(
            "features", toxicity_features(F.col("text"), fold_lexicon)
        )
        for fold_id, fold_lexicon in enumerate(fold_lexicons)
    )
    # Boosting runs a job for every level of every tree, so coalesce this small, narrow dataset into few partitions.
    n_rows = sum(row.rows for row in fold_stats)
    n_partitions = math.ceil(n_rows / _ROWS_PER_TRAINING_TASK)
    vectors_df = (
        materialize(features_df.drop("text"))
        .coalesce(n_partitions)
        .sortWithinPartitions("example", "label")
    )
    vectors_df = materialize(vectors_df).withColumn(
        "features", array_to_vector("features")
    )
    classifier = GBTClassifier(maxIter=n_trees, seed=seed, **_GBT_PARAMS)
    trees = classifier.fit(vectors_df.filter(F.col("fold") != _CALIBRATION_FOLD))
    holdout_df = vectors_df.filter(F.col("fold") == _CALIBRATION_FOLD)
    mean_weight = sum(row.weight for row in fold_stats) / n_rows
    return ToxicityModel(
        lexicon, prior, trees, _fit_calibrator(holdout_df, trees, mean_weight)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column: the calibrated probability that the whole ``text`` would be labelled toxic.

    No other column is used, so identical texts get identical scores. A null text is scored as an empty string.
    Isotonic curves have flat segments, so the uncalibrated score is blended in with weight 0.001 to break ties.
    """
    passthrough = PassthroughColumns(docs)
    if model.trees is None:
        return passthrough.restore(
            passthrough.rows.withColumn("toxicity", F.lit(model.prior)), "toxicity"
        )
    features_df = passthrough.rows.withColumn(
        "features",
        array_to_vector(toxicity_features(passthrough["text"], model.lexicon)),
    )
    scored_df = model.calibration.transform(
        _add_uncalibrated_scores(features_df, model.trees)
    )
    toxicity = (1 - _TIE_BREAK) * F.col("calibrated") + _TIE_BREAK * F.col(
        "uncalibrated"
    )
    return passthrough.restore(scored_df.withColumn("toxicity", toxicity), "toxicity")
