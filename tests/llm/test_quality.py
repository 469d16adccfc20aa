import random
from itertools import batched, combinations

import numpy as np
import pytest

from escheat.llm.quality import STATISTICS, evaluate_quality, add_text_statistics
from escheat.llm.robust_covariance import (
    chi_square_quantile,
    run_concentration_steps,
    fit_mcd,
    squared_distance,
)
from escheat.scratch import materialize
from tests.llm import plain
from tests.llm.corpus import make_edge_case_documents, generate_text, table


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "É", "𝒜", "\n", "\r\n", " ", "#", "<"], k=n))
        for n in range(150)
    ]
    rows = make_edge_case_documents() + [
        (0, text, None, None) for text in [*noisy_texts, "a a a a", "la " * 50_000]
    ]
    for row in add_text_statistics(table(spark, rows)).collect():
        assert tuple(
            row[name] for name in STATISTICS[:5]
        ) == plain.compute_text_statistics(row.text)
        words = plain.words(row.text)
        assert row.n_short_words == sum(len(word) <= 3 for word in words)
        assert row.n_capital_words == sum(any(map(str.isupper, word)) for word in words)
        assert row.n_marked_words == sum(not word.isalpha() for word in words)
        assert row.n_echoed_words == sum(
            len(window) - len(set(window)) for window in batched(words, 50)
        )


def test_chi_square_quantiles_match_tabulated_values():
    actual = [chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.975, 6))]
    assert actual == pytest.approx([3.841, 1.386, 14.449], abs=1e-3)


def test_mcd_is_robust_to_one_third_outliers_per_scope(spark):
    rng = np.random.default_rng(1)
    features = ["x", "y", "z"]
    distributions = {
        "one": ([0, 0, 0], [[400, 380, 0], [380, 400, 0], [0, 0, 0]]),
        "two": ([500, -90, 7], np.eye(3) * 100),
    }
    clean_samples = {
        scope: rng.multivariate_normal(*params, 2000)
        for scope, params in distributions.items()
    }
    rows = [
        (scope, is_outlier, *point)
        for scope, samples in clean_samples.items()
        for is_outlier, points in (
            (False, samples),
            (True, samples[:1000] + [80, -80, 0]),
        )
        for point in points.tolist()
    ]
    points_df = materialize(
        table(
            spark,
            rows,
            "scope string, is_outlier boolean, x double, y double, z double",
        )
    )
    estimates_df = fit_mcd(points_df, features, n_scopes=2)
    result_pdf = (
        points_df.join(estimates_df, "scope")
        .withColumn("d", squared_distance(features))
        .toPandas()
    )
    for scope, samples in clean_samples.items():
        inliers = result_pdf[(result_pdf.scope == scope) & ~result_pdf.is_outlier]
        centered = inliers[features].to_numpy() - samples.mean(axis=0)
        expected = np.einsum(
            "ij,jk,ik->i",
            centered,
            np.linalg.inv(np.cov(samples.T) + np.eye(3)),
            centered,
        )
        assert inliers.d.to_numpy() == pytest.approx(expected, rel=0.15, abs=0.2)
    assert result_pdf[result_pdf.is_outlier].d.min() > chi_square_quantile(0.9999, 3)


def test_concentration_steps_match_exhaustive_search_on_small_samples(spark):
    rng = np.random.default_rng(2)
    groups = [
        rng.normal(size=(13, 2)) @ rng.normal(size=(2, 2)) * 10.0**scale
        for scale in range(1, 5)
    ]
    rows = [
        (scope, *point)
        for scope, samples in enumerate(groups)
        for point in samples.tolist()
    ]
    points_df = materialize(table(spark, rows, "scope int, x double, y double"))
    for estimate in run_concentration_steps(
        points_df, ["x", "y"], n_scopes=4, seeded_starts=150, tolerance=1e-9
    ).collect():
        best_subset = min(
            map(np.array, combinations(groups[estimate.scope], 8)),
            key=lambda subset: np.linalg.det(np.cov(subset.T)),
        )
        assert [estimate.mean_0, estimate.mean_1] == pytest.approx(best_subset.mean(0))


def test_rejects_multivariate_outlier_with_typical_individual_features(spark):
    rng = np.random.default_rng(3)
    n_capital = [*rng.normal(1500, 150, 1000).astype(int).tolist(), 1300, 1700]
    n_marked = [n + int(rng.normal(0, 15)) for n in n_capital[:-2]] + [1700, 1700]
    n_chars, n_short, n_repeated = (
        rng.normal([50_000, 3000, 1500], [2000, 150, 150], (len(n_marked), 3))
        .astype(int)
        .T.tolist()
    )
    rows = [
        ("aa", "web", 10_000, n, 0, 0, 0, *counts)
        for n, *counts in zip(n_chars, n_short, n_capital, n_marked, n_repeated)
    ]
    schema = ", ".join(
        ["lang string", "source string", *(f"{name} long" for name in STATISTICS)]
    )
    results = {
        row[: len(rows[0])]: row
        for row in evaluate_quality(table(spark, rows, schema)).collect()
    }
    assert [results[row].kept for row in rows] == [True] * 1000 + [False, True]

    points = np.log(
        np.array([n_chars, n_short, n_capital, n_marked, n_repeated]).T / 10_000
        + [0, 0.1, 0.1, 0.1, 0.1]
    )
    centered = points - points[:1000].mean(0)
    assert (abs(centered[1000]) < 3 * points.std(0)).all()
    expected = (
        np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(np.cov(points[:1000].T)), centered
        )
        ** 0.5
    )
    assert [results[row].distance for row in rows] == pytest.approx(
        expected, rel=0.15, abs=0.1
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    def make_tabular_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    rows = [(100 + n, generate_text(n, 60 + 3 * n), "aa", "web") for n in range(70)]
    rows += [(200 + n, make_tabular_text(n), "aa", "tables") for n in range(30)]
    # Synthetic low-quality text. Its duplicates and near-duplicates make up most of the "web" source's rows.
    low_quality_texts = [
        make_tabular_text("x"),
        generate_text("y", 90).upper(),
        " ".join(map(str, range(90))),
        *[generate_text("z", 90).replace(" ", "$$ ")] * 99,
    ]
    low_quality_texts += [
        generate_text("near copies", 300 + n).replace(" ", "!! ").upper()
        for n in range(35)
    ]
    rows += [(300 + n, text, "aa", "web") for n, text in enumerate(low_quality_texts)]
    rows += [
        (500, "again and " * 40, "aa", "web"),
        (501, generate_text(1, 49), "aa", "web"),
        (502, generate_text(1, 50), "aa", "web"),
    ]
    return evaluate_quality(
        add_text_statistics(table(spark, rows + make_edge_case_documents())),
        min_peers=20,
    ).collect()


def test_rejects_low_quality_documents_and_keeps_clean_ones(verdicts):
    web_rows = [row for row in verdicts if row.source == "web" and row.doc_id < 500]
    assert not any(row.base_failed for row in web_rows)
    assert sorted(row.doc_id for row in web_rows if row.kept) == list(range(100, 170))


def test_outliers_are_detected_per_source(verdicts):
    assert [row.kept for row in verdicts if row.source == "tables"] == [True] * 30


def test_base_rules_apply_before_outlier_detection(verdicts):
    results = {
        row.doc_id: (row.base_failed, row.kept, row.distance is None)
        for row in verdicts
    }
    assert [results[n] for n in (20, 21, 22, 500, 501)] == [(True, False, True)] * 5
    assert results[502] == (False, True, False)


def test_small_and_null_groups_fall_back_to_broader_scope(verdicts):
    assert [row.kept for row in verdicts if row.doc_id in (0, 26)] == [True] * 3
    assert None not in {row.kept for row in verdicts}


def test_single_document_is_kept_with_zero_distance(spark):
    [row] = evaluate_quality(
        add_text_statistics(table(spark, [(1, generate_text(1, 60), None, None)]))
    ).collect()
    assert row.kept and row.distance == pytest.approx(0, abs=1e-6)
