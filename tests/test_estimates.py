"""Test that sketches stay within their error bounds and that models generalize to held-out pairs."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from escheat import Sources
from escheat.plans import learning, statistics
from escheat.plans.leads_sql import AS_OF_DATE, NAMES_MATCH, register_date
from escheat.sources.store import StoredFiles
from tests.compare import assert_same_rows, group_rows, fetch_sql_rows

MATCH_KEY = "id_dnupro, nom, prenom, date_naissance, date_deces"


@pytest.fixture
def large_sample(sample):
    return str(Path(sample).with_name("sf0.1"))


def group_by_department(rows):
    return {None: rows, **group_rows(rows, lambda row: row["id_com"][:2])}


def roc_auc(labelled_scores):
    """Return the probability that a positive pair scores higher than a negative pair."""
    positives, negatives = (
        sorted(score for label, score in labelled_scores if label is target)
        for target in (True, False)
    )
    return sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ) / (2 * len(positives) * len(negatives))


def test_approx_distinct_counts_are_within_tolerance(spark, large_sample):
    groups = group_by_department(fetch_sql_rows(large_sample, "FROM parcel_lead"))
    actual = statistics.approx_deceased_owner_counts(spark, large_sample).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(dep, len(rows)) for dep, rows in groups.items()]
    )
    for row in actual:
        persons = {
            (lead["surname"], lead["given_names"], lead["birth_date"])
            for lead in groups[row.dep]
        }
        assert row.n_persons == pytest.approx(len(persons), rel=0.05, abs=2)
        assert row.n_parcels == pytest.approx(
            len({lead["id_par"] for lead in groups[row.dep]}), rel=0.05, abs=2
        )


def test_days_since_death_quantiles_are_within_rank_tolerance(spark, tables):
    query = f"SELECT id_com, {AS_OF_DATE} - {register_date('date_deces')} AS days FROM parcel_lead WHERE days >= 0"
    groups = group_by_department(fetch_sql_rows(tables, query))
    actual = statistics.approx_days_since_death(spark, tables).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(dep, len(rows)) for dep, rows in groups.items()]
    )
    for row in actual:
        days, rank_tolerance = (
            sorted(lead["days"] for lead in groups[row.dep]),
            1 + row.n_rows / 100,
        )
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[2:]):
            assert estimate in [
                value
                for rank, value in enumerate(days, 1)
                if abs(rank - quantile * len(days)) <= rank_tolerance
            ]


def test_held_out_predictions_outperform_standard_rule(spark, large_sample):
    query = f"SELECT *, (same_birth AND {NAMES_MATCH}) IS TRUE AS accepted FROM checked_pair"
    labelled = {
        row["id_verif"]: row
        for row in fetch_sql_rows(large_sample, query)
        if row["meme_personne"] is not None
    }
    actual = learning.learned_match_validation(spark, large_sample).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(key, row["meme_personne"]) for key, row in labelled.items()],
    )

    fold_sizes = Counter(row.fold for row in actual)
    assert [fold_sizes[fold] for fold in range(5)] == pytest.approx(
        [len(actual) / 5] * 5, rel=0.05
    )
    rows_by_account = group_rows(
        actual, lambda row: labelled[row.id_verif]["id_dnupro"] or row.id_verif
    )
    assert all(
        len({row.fold for row in rows}) == 1 for rows in rows_by_account.values()
    )

    assert all(row.predicted == (row.probability >= 0.5) for row in actual)
    assert roc_auc([(row.meme_personne, row.probability) for row in actual]) >= 0.92
    n_correct_by_rule = sum(
        row["accepted"] == row["meme_personne"] for row in labelled.values()
    )
    assert sum(row.predicted == row.meme_personne for row in actual) > n_correct_by_rule


def test_fold_labels_do_not_leak_into_fold_scores(spark, awkward):
    def score_first_fold(sources):
        scored_df = learning.learned_match_validation(spark, sources)
        return sorted(
            scored_df.filter("fold = 0").select("id_verif", "probability").collect()
        )

    baseline_scores = score_first_fold(awkward)
    in_fold = F.col("id_verif").isin([row.id_verif for row in baseline_scores])
    pairs_df = spark.read.parquet(f"{awkward}/verifications.parquet")
    flipped_sources = Sources(
        tables={
            "verifications": pairs_df.withColumn(
                "meme_personne", F.col("meme_personne") != in_fold
            )
        }
    )
    assert all(0 <= row.probability <= 1 for row in baseline_scores)
    assert score_first_fold(flipped_sources) == baseline_scores


def test_threshold_curve(spark, sample):
    scored_rows = learning.learned_match_validation(spark, sample).collect()
    n_positives = sum(row.meme_personne for row in scored_rows)
    expected = []
    for threshold in (0.0, 0.25, 0.5, 0.75):
        labels = [
            row.meme_personne for row in scored_rows if row.probability >= threshold
        ]
        expected.append(
            (
                threshold,
                len(labels),
                sum(labels),
                sum(labels) / len(labels),
                sum(labels) / n_positives,
            )
        )
    assert_same_rows(
        learning.match_threshold_curve(spark, sample, steps=4).collect(), expected
    )


def test_lead_scores_rank_false_matches_below_true_matches(
    spark, large_sample, tmp_path
):
    actual = learning.learned_lead_scores(spark, large_sample, tmp_path).collect()
    matches = fetch_sql_rows(large_sample, f"SELECT DISTINCT {MATCH_KEY} FROM pair")
    assert_same_rows(
        [row[:-1] for row in actual], [match.values() for match in matches]
    )
    assert Path(StoredFiles(spark, tmp_path).location(), "metadata").is_dir()

    scores = {row[:-1]: row.probability for row in actual}
    reviewed_pairs = [
        tuple(row.values())
        for row in fetch_sql_rows(
            large_sample, f"SELECT meme_personne, {MATCH_KEY} FROM verifications"
        )
    ]
    assert (
        roc_auc(
            [(row[0], scores[row[1:]]) for row in reviewed_pairs if row[1:] in scores]
        )
        >= 0.7
    )


def test_unsupervised_model_matches_reference_em_fit_on_all_pairs(spark, tables):
    def get_name_fields(surname, given_names):
        return [surname, *re.findall("[^ ,]+", given_names or ""), None, None][:3]

    def get_agreement_pattern(pair):
        name_fields = get_name_fields(
            pair["surname"], pair["given_names"]
        ), get_name_fields(pair["nom_norm"], pair["prenom_norm"])
        return tuple(bool(left) and left == right for left, right in zip(*name_fields))

    counts = Counter(
        map(
            get_agreement_pattern,
            fetch_sql_rows(
                tables,
                "SELECT surname, given_names, nom_norm, prenom_norm FROM same_day",
            ),
        )
    )
    class_params = [(0.01, [0.9] * 3), (0.99, [0.1] * 3)]

    def posterior(pattern):
        p_match, p_non_match = (
            prior
            * math.prod(
                rate if agrees else 1 - rate for rate, agrees in zip(rates, pattern)
            )
            for prior, rates in class_params
        )
        return p_match / (p_match + p_non_match)

    def estimate_params(weights):
        total_weight = sum(weights.values())
        rates = [
            sum(weight for pattern, weight in weights.items() if pattern[i])
            / total_weight
            for i in range(3)
        ]
        prior, *rates = (
            min(max(value, 1e-9), 1 - 1e-9)
            for value in (total_weight / counts.total(), *rates)
        )
        return prior, rates

    for _ in range(50):
        match_weights = {
            pattern: count * posterior(pattern) for pattern, count in counts.items()
        }
        class_params = [
            estimate_params(match_weights),
            estimate_params(
                {
                    pattern: counts[pattern] - weight
                    for pattern, weight in match_weights.items()
                }
            ),
        ]

    actual = learning.unsupervised_match_model(spark, tables).collect()
    assert {row[:3]: row.n_pairs for row in actual} == counts
    assert [row.probability for row in actual] == pytest.approx(
        [posterior(row[:3]) for row in actual], abs=1e-9
    )
