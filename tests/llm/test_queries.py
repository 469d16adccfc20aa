"""Check the queries against SQL, brute-force references or held-out labels on sample, edge-case and empty tables."""

import base64
import hashlib
import zlib
from collections import Counter
from functools import cache

import pytest

from escheat.llm import queries
from escheat.llm.queries_sql import BENCHMARK_OVERLAP
from tests.compare import assert_same_rows, group_rows, run_sql
from tests.llm import plain


@cache
def stored(spark, folder, name):
    return queries.read_table(spark, folder, name).collect()


@cache
def rows_of(query, spark, folder):
    rows = query(spark, folder).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in stored(spark, folder, "documents")
    )
    return rows


@pytest.fixture
def docs(spark, corpus):
    return stored(spark, corpus, "documents")


@pytest.fixture
def labels(spark, sample):
    return {row.doc_id: row for row in stored(spark, sample, "labels")}


def share(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_warc_captures(spark, corpus):
    payloads = {
        row.page_id: (row.html or "").encode() for row in stored(spark, corpus, "pages")
    }
    min_page_ids = {
        payload: page_id for page_id, payload in sorted(payloads.items(), reverse=True)
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if min_page_ids[payload] == page_id
            else ("revisit", min_page_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    actual = queries.warc_captures(spark, corpus).orderBy("position").collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert [row.url_key for row in actual] == sorted(row.url_key for row in actual)


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.language_predictions, 3, 1),
        (queries.toxicity_scores, 5, 0),
        (queries.quality_scores, 3, 1),
    ],
)
def test_every_document_has_score_and_held_out_flag(spark, corpus, query, folds, fold):
    for row in rows_of(query, spark, corpus):
        assert 0 <= row.score <= 1
        assert row.held_out == (
            None
            if row.doc_id is None
            else zlib.crc32(str(row.doc_id).encode()) % folds == fold
        )


def test_language_predictions_are_accurate(spark, sample):
    languages = {row.doc_id: row.lang for row in stored(spark, sample, "documents")}
    rows = rows_of(queries.language_predictions, spark, sample)
    assert (
        share(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_toxicity_scores_are_accurate(spark, sample, labels):
    rows = [
        row
        for row in rows_of(queries.toxicity_scores, spark, sample)
        if row.held_out and row.doc_id in labels
    ]
    rows_by_label = group_rows(rows, lambda row: labels[row.doc_id].toxic)
    assert (
        share(
            toxic.score > clean.score
            for toxic in rows_by_label[1]
            for clean in rows_by_label[0]
        )
        > 0.95
    )
    assert (
        share(
            row.predicted == label
            for label, label_rows in rows_by_label.items()
            for row in label_rows
        )
        > 0.95
    )


def test_shard_placements(spark, corpus, docs):
    rows = rows_of(queries.shard_placements, spark, corpus)
    texts = [(row.text or "").encode() for row in docs]
    expected = [
        (
            row.doc_id,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            plain.shard(row.doc_id, queries.EIGHT_SHARDS),
        )
        for row, text in zip(docs, texts)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    for shard_rows in group_rows(rows, lambda row: row.shard).values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_secret_findings(spark, corpus, docs):
    def build_expected_row(doc_id, text):
        spans = plain.find_known_secrets(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return doc_id, *counts, digest(serialized_spans), serialized_spans

    actual = [
        (
            *row[:5],
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            ),
        )
        for row in rows_of(queries.secret_findings, spark, corpus)
    ]
    assert_same_rows(actual, [build_expected_row(row.doc_id, row.text) for row in docs])


def test_quality_statistics(spark, corpus, docs):
    rows = rows_of(queries.quality_verdicts, spark, corpus)
    assert_same_rows(
        [row[:6] for row in rows],
        [(row.doc_id, *plain.compute_text_statistics(row.text)) for row in docs],
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )


def test_quality_verdicts_match_labels(spark, sample, labels):
    base_passed_rows = [
        row
        for row in rows_of(queries.quality_verdicts, spark, sample)
        if not row.base_failed
    ]
    assert (
        share(
            row.kept == labels[row.doc_id].quality
            for row in base_passed_rows
            if row.doc_id in labels
        )
        > 0.99
    )


def test_simhash_components(spark, corpus, docs):
    doc_fingerprints = [(row.doc_id, plain.fingerprint(row.text)) for row in docs]
    components = plain.fingerprint_components(
        [fingerprint for _, fingerprint in doc_fingerprints]
    )
    members = group_rows(
        [pair for pair in doc_fingerprints if pair[0] is not None],
        lambda pair: components[pair[1]],
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(members[components[fingerprint]], default=[None])[0],
        )
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert_same_rows(rows_of(queries.simhash_components, spark, corpus), expected)


def test_benchmark_overlap(spark, corpus, docs):
    findings = [
        (
            row.doc_id,
            *plain.measure_contamination(row.text, stored(spark, corpus, "benchmark")),
        )
        for row in docs
    ]
    expected = [
        (*counts, len(items), digest(",".join(items)), counts[2] > 0)
        for *counts, items in findings
    ]
    assert_same_rows(rows_of(queries.benchmark_overlap, spark, corpus), expected)


def test_benchmark_overlap_matches_sql(spark, sample):
    rows = rows_of(queries.benchmark_overlap, spark, sample)
    assert_same_rows(rows, run_sql(sample, BENCHMARK_OVERLAP).fetchall())
    assert any(row.contaminated for row in rows)


def test_source_mix(spark, corpus, docs):
    rows = rows_of(queries.source_mix, spark, corpus)
    assert_same_rows(
        [row[:2] for row in rows],
        [(row.doc_id, len(plain.words(row.text))) for row in docs],
    )
    assert all(row.taken <= 2 * row.size for row in rows)
    source_groups = group_rows(rows, lambda row: row.source).values()
    assert sum(source_rows[0].target for source_rows in source_groups) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for source_rows in source_groups:
        assert (
            source_rows[0].target
            <= 2 * source_rows[0].source_size
            == 2 * sum(row.size for row in source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_source_mix_meets_each_target_within_tolerance(spark, sample):
    for source_rows in group_rows(
        rows_of(queries.source_mix, spark, sample), lambda row: row.source
    ).values():
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.001
        )
