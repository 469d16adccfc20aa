"""Quality filtering: two fixed rules, then robust outlier detection on text statistics. Built-in functions only.

Typical values vary by language and source, and low-quality text would bias the sample mean and covariance. Each
document is therefore compared with a minimum covariance determinant (MCD) estimate for its own language and source.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escheat.llm.frames import PassthroughColumns
from escheat.llm.robust_covariance import (
    fit_mcd,
    squared_distance,
    materialize_per_scope,
)
from escheat.llm.texts import WORD_PATTERN, as_bytes, sha256_digest, words
from escheat.operators.joins import skew_join
from escheat.scratch import materialize

STATISTICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_short_words", "n_capital_words", "n_marked_words", "n_echoed_words"),
)
# Log ratios that are independent of text length. Each must vary across typical texts: a count that is usually zero,
# such as the symbol count, would have zero variance within the MCD subset.
FEATURES = {
    "word_length": "ln(word_chars / n_words)",
    "short_words": "ln(0.1 + n_short_words / n_words)",
    "capital_words": "ln(0.1 + n_capital_words / n_words)",
    "marked_words": "ln(0.1 + n_marked_words / n_words)",
    "echoed_words": "ln(0.1 + n_echoed_words / n_words)",
}
_SEGMENT_WORDS = 50


def _sorted_window_keys(tokens: Column) -> Column:
    """Return sorted keys, one per three-word window, with its hash in the high 32 bits and position in the low 32."""
    positions = F.when(
        F.size(tokens) >= 3, F.sequence(F.lit(0), F.size(tokens) - 3)
    ).otherwise(F.array())
    return F.sort_array(
        F.transform(
            positions,
            lambda i: F.shiftleft(
                F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2]), 32
            )
            + i,
        )
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that have the same key as an adjacent element."""

    def has_duplicate(element: Column, i: Column) -> Column:
        return key_fn(element).isin(
            key_fn(F.get(sorted_array, i - 1)), key_fn(F.get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, has_duplicate)


def _candidate_repeat_windows(tokens: Column, keys: Column) -> Column:
    """Return the sorted text and position of windows with a duplicate hash. Only these need an exact comparison."""

    def decode_window(key: Column) -> Column:
        position = key.bitwiseAND(0xFFFFFFFF).cast("int")
        text = F.concat_ws(
            " ", tokens[position], tokens[position + 1], tokens[position + 2]
        )
        return F.struct(text.alias("text"), position.alias("place"))

    return F.sort_array(
        F.transform(
            _filter_adjacent_duplicates(keys, lambda key: F.shiftright(key, 32)),
            decode_window,
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    repeat_starts = _filter_adjacent_duplicates(windows, lambda window: window["text"])[
        "place"
    ]
    covered_positions = F.transform(
        repeat_starts, lambda start: F.array(start, start + 1, start + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _count_segment_repeats(tokens: Column) -> Column:
    """Count repeats within segments by hashing each word with its segment offset.

    Slicing would copy the whole array once per segment.
    """
    keys = F.transform(
        tokens,
        lambda word, position: F.xxhash64(word, position - position % _SEGMENT_WORDS),
    )
    return F.size(tokens) - F.size(F.array_distinct(keys))


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts computed over the full ``text``, all 0 if it is null or empty. Takes O(n log n) for n words.

    Returns:
        ``docs`` with ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of ``#*$%&|<>``),
        ``n_dup_lines`` (lines that contain a word and duplicate an earlier line), ``n_repeat_words`` (words in
        three-word windows that occur more than once), ``n_short_words`` (up to 3 characters), ``n_capital_words``
        (containing an uppercase letter), ``n_marked_words`` (containing a non-letter) and ``n_echoed_words`` (seen
        earlier in the same 50-word segment).
    """
    passthrough = PassthroughColumns(docs)
    text = F.coalesce(passthrough["text"], F.lit(""))
    tokenized = (
        passthrough.rows.withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("words", words(text))
        .withColumn("keys", _sorted_window_keys(F.col("words")))
        .withColumn("windows", _candidate_repeat_windows(F.col("words"), F.col("keys")))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_short_words": F.size(F.filter("words", lambda word: F.length(word) <= 3)),
        "n_capital_words": F.regexp_count(text, F.lit(r"\p{Lu}\S*+")),
        "n_marked_words": F.regexp_count(text, F.lit(r"\P{L}(?<![\s\p{M}])\S*+")),
        "n_echoed_words": _count_segment_repeats(F.col("words")),
    }
    return passthrough.restore(
        tokenized.withColumns(
            {name: count.cast("long") for name, count in counts.items()}
        ),
        *STATISTICS,
    )


def _peer_group_keys(lang: Column, source: Column) -> Column:
    """Return a document's peer group keys, most specific first: language and source, language, whole corpus."""
    return F.array(
        F.to_json(F.array(lang, source)), F.to_json(F.array(lang)), F.lit("[]")
    )


def _fit_peer_estimates(doc_features: DataFrame, min_peers: int) -> DataFrame:
    """For each distinct ``scopes`` array, fit an MCD estimate on the most specific scope that has enough points."""
    distinct_features = (
        doc_features.filter("NOT base_failed").select("scopes", *FEATURES).distinct()
    )
    points = materialize(distinct_features).select(
        F.explode("scopes").alias("scope"), *FEATURES
    )
    eligible_scopes = (
        points.groupBy("scope")
        .count()
        .filter((F.col("count") >= min_peers) | (F.col("scope") == "[]"))
    )
    groups = doc_features.select("scopes").distinct()
    n_groups = doc_features.agg(F.approx_count_distinct("scopes")).first()[0]
    candidates = skew_join(
        groups.select("scopes", F.posexplode("scopes").alias("width", "scope")),
        eligible_scopes,
        ["scope"],
    )
    selected_scopes = materialize_per_scope(
        candidates.groupBy("scopes").agg(F.min_by("scope", "width").alias("scope")),
        n_groups,
    )
    training_points = materialize(
        skew_join(points, selected_scopes.select("scope").distinct(), ["scope"], "semi")
    )
    estimates = materialize_per_scope(
        fit_mcd(training_points, list(FEATURES), n_groups), n_groups
    )
    return materialize_per_scope(
        skew_join(selected_scopes, estimates, ["scope"]), n_groups
    )


def evaluate_quality(
    doc_stats: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_distance: float = 10.0,
    min_peers: int = 50,
) -> DataFrame:
    """Evaluate documents from their ``add_text_statistics`` columns, ``lang`` and ``source``.

    The input is materialized once. Estimates are fitted on all documents that pass the fixed rules, deduplicated by
    feature values so that heavily duplicated text can't dominate the fit. A language and source with fewer than
    ``min_peers`` points falls back to its language, then to the whole corpus. Null is treated as a regular language or
    source, and identical rows get identical results. A document with no words always fails the fixed rules.

    Returns:
        ``doc_stats`` with ``base_failed`` (too few words, or too many repeated words), the Mahalanobis ``distance``
        (null if ``base_failed``) and ``kept`` (passed the fixed rules and is within ``max_distance``). The default
        threshold is twice what normally distributed points would need, because short texts have higher variance.
    """
    passthrough = PassthroughColumns(doc_stats)
    materialized = materialize(passthrough.rows).withColumns(
        {name: passthrough[name] for name in STATISTICS}
    )
    fails_rules = F.expr(
        f"n_words < {max(1, min_words)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    features = {
        name: F.when(~fails_rules, F.expr(formula))
        for name, formula in FEATURES.items()
    }
    scopes = _peer_group_keys(
        passthrough["lang"].cast("string"), passthrough["source"].cast("string")
    )
    doc_features = materialized.withColumns(
        {"base_failed": fails_rules, "scopes": scopes, **features}
    )

    scored = skew_join(
        doc_features, _fit_peer_estimates(doc_features, min_peers), ["scopes"], "left"
    )
    scored = scored.withColumn(
        "distance", F.sqrt(F.abs(squared_distance(list(FEATURES))))
    )
    is_kept = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    return passthrough.restore(
        scored.withColumn("kept", is_kept), "base_failed", "distance", "kept"
    )


def drop_low_quality_documents(docs: DataFrame, **thresholds: float) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality`` on ``text``, ``lang`` and ``source``, unchanged.

    The text is never materialized. The result rescans ``docs`` and anti-joins on the digests of rejected documents.
    """
    passthrough = PassthroughColumns(docs)
    peer_key = F.to_json(
        F.array(
            passthrough["lang"].cast("string"), passthrough["source"].cast("string")
        )
    )
    hashed_docs = passthrough.rows.withColumn(
        "digest",
        sha256_digest(F.concat(as_bytes(peer_key), as_bytes(passthrough["text"]))),
    )
    doc_stats = add_text_statistics(
        hashed_docs.select(
            "digest",
            *(passthrough[name].alias(name) for name in ("text", "lang", "source")),
        )
    )
    rejected_digests = (
        evaluate_quality(doc_stats.drop("text"), **thresholds)
        .filter("NOT kept")
        .select("digest")
        .distinct()
    )
    return passthrough.restore(
        skew_join(hashed_docs, materialize(rejected_digests), ["digest"], "anti")
    )
