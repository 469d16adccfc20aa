import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from escheat.llm.discriminant import Shrinkage, fit_discriminant
from escheat.llm.quality_classifier import (
    load_quality_model,
    add_style_features,
    save_quality_model,
    score_quality,
    train_quality_model,
)
from escheat.llm.queries import quality_scores, read_table
from escheat.llm.style_features import WORD_CLASS_PATTERNS
from escheat.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import make_edge_case_documents, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def reference_features(text):
    words = plain.words(text)
    lines = [line for line in (text or "").split("\n") if line]
    trigrams = list(zip(words, words[1:], words[2:]))

    def arcsine_ratio(count, items=words):
        return math.asin(math.sqrt(count / (len(items) + 8)))

    return [
        math.log1p(len(words)),
        math.log1p(sum(map(len, words)) / (len(words) + 8)),
        arcsine_ratio(len(set(words))),
        arcsine_ratio(max(Counter(words).values(), default=1) - 1),
        arcsine_ratio(len(trigrams) - len(set(trigrams))),
        arcsine_ratio(len(lines) - len(set(lines)), lines),
        *(
            arcsine_ratio(sum(bool(regex.search(pattern, word)) for word in words))
            for pattern in WORD_CLASS_PATTERNS.values()
        ),
    ]


def document(n):
    """Build a synthetic document row. Every fourth document is one of three low-quality variants."""
    text = generate_text(n, 40 + n % 90)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(text.split()[:7] * 12),
    ]
    return n, text if n % 4 else low_quality_texts[n % 3], None, None


def make_training_examples(spark, points_by_class):
    rows = [
        (point, label)
        for label, points in enumerate(points_by_class)
        for point in np.asarray(points, float).tolist()
    ]
    return table(spark, rows, "features array<double>, label int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(100, 500)] + [
        (None, 1),
        (20, None),
        (21, 7),
        (101, 1),
        (102, 0),
    ]
    features_df = materialize(
        add_style_features(
            table(spark, [*map(document, range(100, 500)), *make_edge_case_documents()])
        )
    )
    return train_quality_model(features_df, table(spark, labels, LABELS_SCHEMA))


def collect_quality_scores(spark, model, docs):
    return [
        row.quality
        for row in score_quality(
            add_style_features(table(spark, docs)), model
        ).collect()
    ]


def test_style_features_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "bb ",
        "É",
        "OK",
        "𝒜",
        "\n",
        "\r\n",
        " ",
        "#",
        "7",
        "!!",
        ". ",
        "\xa0",
    ]
    rows = make_edge_case_documents() + [
        (0, "".join(rng.choices(fragments, k=n)), None, None) for n in range(150)
    ]
    for row in add_style_features(table(spark, rows)).collect():
        assert row.style == pytest.approx(reference_features(row.text))


def test_log_odds_match_direct_inversion_of_shrunk_covariances(spark):
    rng = np.random.default_rng(1)
    points_by_class = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + shift
        for n, shift in ((60, 5), (200, 6))
    ]
    all_points = np.concatenate(points_by_class)
    priors = [60 / 260, 200 / 260]
    pooled = sum(
        prior * np.cov(points.T, bias=True)
        for prior, points in zip(priors, points_by_class)
    )

    def log_density(points, prior):
        blended = 0.7 * np.cov(points.T, bias=True) + 0.3 * pooled
        target = np.diag(all_points.var(0))
        covariance = (
            0.9 * blended + 0.1 * np.trace(blended @ np.linalg.inv(target)) / 3 * target
        )
        offsets = all_points - points.mean(0)
        distances = np.einsum(
            "ij,jk,ik->i", offsets, np.linalg.inv(covariance), offsets
        )
        return math.log(prior) - (distances + math.log(np.linalg.det(covariance))) / 2

    discriminant = fit_discriminant(
        make_training_examples(spark, points_by_class),
        3,
        [Shrinkage(pooled=0.3, diagonal=0.1)],
    )
    negative_log_density, positive_log_density = map(
        log_density, points_by_class, priors
    )
    assert discriminant.log_odds(all_points) == pytest.approx(
        positive_log_density - negative_log_density
    )


def test_cross_validation_selects_no_pooling_when_only_covariances_differ(spark):
    rng = np.random.default_rng(2)
    points_by_class = [rng.normal(size=(400, 2)) * std_dev for std_dev in (20, 1)]
    discriminant = fit_discriminant(make_training_examples(spark, points_by_class), 2)
    assert discriminant.shrinkage.pooled == 0
    assert all(
        np.mean((discriminant.log_odds(points) > 0) == label) > 0.95
        for label, points in enumerate(points_by_class)
    )


def test_fit_handles_single_row_class_and_constant_features(spark):
    discriminant = fit_discriminant(
        make_training_examples(spark, [[[0, 3]], [[1, 3]] * 5]), 2
    )
    assert (discriminant.log_odds(np.array([[0, 3], [1, 3]])) > 0).tolist() == [
        False,
        True,
    ]


def test_classifies_held_out_documents(spark, model):
    scores = collect_quality_scores(spark, model, [*map(document, range(1000, 1200))])
    assert [score >= 0.5 for score in scores] == [n % 4 > 0 for n in range(1000, 1200)]
    assert len(set(scores)) == len(
        {tuple(reference_features(document(n)[1])) for n in range(1000, 1200)}
    )


def test_edge_case_scores_are_valid_and_unchanged_after_model_reload(
    spark, model, tmp_path
):
    scores = collect_quality_scores(spark, model, make_edge_case_documents())
    score_by_text = dict(zip((row[1] for row in make_edge_case_documents()), scores))
    assert (
        all(0 < score < 1 for score in scores)
        and score_by_text[None] == score_by_text[""]
    )
    save_quality_model(spark, model, str(tmp_path))
    assert (
        collect_quality_scores(
            spark, load_quality_model(spark, str(tmp_path)), make_edge_case_documents()
        )
        == scores
    )


@pytest.mark.parametrize(("labels", "prior"), [([], 0.5), ([(2, 1), (3, 1)], 0.75)])
def test_empty_or_single_class_labels_give_constant_score(spark, odd, labels, prior):
    constant_model = train_quality_model(
        add_style_features(odd), table(spark, labels, LABELS_SCHEMA)
    )
    assert collect_quality_scores(
        spark, constant_model, make_edge_case_documents()
    ) == pytest.approx([prior] * len(make_edge_case_documents()))


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample, tmp_path
):
    rows = quality_scores(spark, sample).collect()
    labels = read_table(spark, sample, "labels").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert (
        np.mean(
            [
                predictions[row.doc_id] == row.quality
                for row in labels
                if row.doc_id in predictions
            ]
        )
        > 0.97
    )

    flipped_labels = [
        (row.doc_id, row.quality ^ (row.doc_id in predictions)) for row in labels
    ]
    table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, sample, "documents").select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        [row[:4] for row in quality_scores(spark, str(tmp_path)).collect()],
        [row[:4] for row in rows],
    )
