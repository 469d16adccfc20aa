"""Models that distinguish true matches from different people with the same name."""

import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.operators import scoring
from escheat.operators.joins import skew_join, union_all
from escheat.operators.linkage import join_person_results, match_persons
from escheat.operators.owners import (
    PERSON_COLUMNS,
    sole_owners,
    materialize_sole_owners,
    with_person_columns,
)
from escheat.operators.ranking import running_total
from escheat.plans import leads
from escheat.schemas import DEATHS, VERIFICATIONS
from escheat.scratch import materialize, output_folder
from escheat.session import side_by_side
from escheat.sources.catalog import Data, scan, scan_owners
from escheat.sources.store import StoredFiles


def _labelled_pairs(spark: SparkSession, data: Data) -> DataFrame:
    return with_person_columns(
        scan(spark, data, VERIFICATIONS).filter("meme_personne IS NOT NULL")
    )


def _assign_folds(pairs: DataFrame, n_folds: int) -> DataFrame:
    """Assign pairs to folds of roughly equal size, in account hash order, keeping each account in a single fold."""
    keyed_pairs = pairs.withColumn(
        "unit", F.expr("xxhash64(id_dnupro, if(id_dnupro IS NULL, id_verif, NULL))")
    )
    cumulative_counts = running_total(keyed_pairs.groupBy("unit").count(), ["unit"])
    folds = cumulative_counts.selectExpr(
        "unit", f"int((2 * before + count) * {n_folds} div (2 * total)) AS fold"
    )
    return skew_join(keyed_pairs, folds, ["unit"]).drop("unit")


def learned_match_validation(
    spark: SparkSession, data: Data, n_folds: int = 5
) -> DataFrame:
    """Cross-validate the match model, scoring each labelled pair with a model trained without its account."""
    output_cols = ("id_verif", "meme_personne", "fold")
    features = scoring.compare_pairs(
        _assign_folds(_labelled_pairs(spark, data), n_folds)
    )
    features = materialize(features.select(*output_cols, *scoring.COMPARISONS))
    pattern_counts = materialize(scoring.count_patterns(features, "fold"))

    def score_held_out_fold(fold: int) -> DataFrame:
        model = scoring.fit_match_model(pattern_counts.filter(F.col("fold") != fold))
        return scoring.score_all_patterns(spark, model).withColumn("fold", F.lit(fold))

    scores = union_all(side_by_side(spark, score_held_out_fold, range(n_folds)))
    scored = features.join(F.broadcast(scores), ["fold", *scoring.COMPARISONS])
    return scored.selectExpr(
        *output_cols, "probability", "probability >= 0.5 AS predicted"
    )


def match_threshold_curve(
    spark: SparkSession, data: Data, steps: int = 20
) -> DataFrame:
    """Compute accepted pair counts, precision and recall on held-out pairs per score threshold, to help choose one."""
    thresholds = [step / steps for step in range(steps)]
    threshold_counts = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.expr(f"count_if(probability >= {threshold}D) AS n_accepted"),
            F.expr(
                f"count_if(probability >= {threshold}D AND meme_personne) AS n_right"
            ),
        )
        for threshold in thresholds
    ]
    return (
        learned_match_validation(spark, data)
        .agg(
            F.array(*threshold_counts).alias("tallies"),
            F.count_if("meme_personne").alias("n_true"),
        )
        .select(F.inline("tallies"), "n_true")
        .withColumn("match_precision", F.try_divide("n_right", "n_accepted"))
        .withColumn("match_recall", F.try_divide("n_right", "n_true"))
        .drop("n_true")
    )


def learned_lead_scores(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each standard match is correct, using a model trained on all labelled pairs.

    The model is saved to ``out_dir`` and reloaded from there for scoring.
    """
    model_store = StoredFiles(spark, output_folder(spark, out_dir))
    pattern_counts = materialize(
        scoring.count_patterns(scoring.compare_pairs(_labelled_pairs(spark, data)))
    )
    model_store.replace(scoring.fit_match_model(pattern_counts).save)

    owners = materialize_sole_owners(scan_owners(spark, data))
    record_cols = DEATHS.schema.names
    matches = (
        match_persons(owners, leads.register(spark, data))
        .select(*PERSON_COLUMNS, *record_cols)
        .distinct()
    )
    scores = scoring.score_all_patterns(
        spark, LogisticRegressionModel.load(model_store.location())
    )
    scored = scoring.compare_pairs(matches).join(
        F.broadcast(scores), list(scoring.COMPARISONS)
    )
    return join_person_results(owners, scored, sifted=True).select(
        "id_dnupro", *record_cols, "probability"
    )


def unsupervised_match_model(
    spark: SparkSession, data: Data, iterations: int = 50
) -> DataFrame:
    """Estimate, without labels, the match probability of each name agreement pattern among pairs sharing a birth date."""
    counts = scoring.count_agreements(
        sole_owners(scan_owners(spark, data)), leads.register(spark, data)
    )
    columns = {
        name: pa.array([pattern[i] for pattern in counts], pa.bool_())
        for i, name in enumerate(scoring.AGREEMENTS)
    }
    columns["n_pairs"] = pa.array(counts.values(), pa.int64())
    columns["probability"] = pa.array(
        scoring.estimate_match_posteriors(counts, iterations), pa.float64()
    )
    return spark.createDataFrame(pa.table(columns))
