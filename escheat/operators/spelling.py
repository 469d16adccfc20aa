"""Substring and trigram similarity joins between two sets of names, with exact results.

Spark estimates the size of a join side before its rows are exploded and could broadcast far too much data,
so these joins use explicit strategy hints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escheat.functions import with_pushdown_barrier
from escheat.functions.names import trigrams
from escheat.operators.joins import skew_join
from escheat.scratch import materialize
from escheat.session import shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20
# Capping the substring length keeps the number of substrings linear in the length of the text.
_MAX_SUBSTRING_LENGTH = 16
_EPSILON = 1e-9


def _repartition_names(names: DataFrame) -> DataFrame:
    """Repartition names before exploding them, since Spark would otherwise pack them into too few tasks."""
    return names.repartition(shuffle_partitions(names.sparkSession), *names.columns)


def substring_join(
    patterns: DataFrame,
    pattern_col: str,
    texts: DataFrame,
    text_col: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join each row of ``texts`` once to each row of ``patterns`` whose non-empty value is a substring of it.

    Texts are exploded into substrings so that this runs as an equi-join. Patterns over the length cap
    are joined on their suffix and then verified in full. The size of ``patterns`` is computed first, and it
    is broadcast only up to ``max_broadcast_bytes``; above that the substrings are shuffled.
    """
    substrings = (
        _repartition_names(texts.filter(F.length(text_col) > 0))
        .selectExpr("*", f"explode(sequence(1, length({text_col}))) AS _start")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({_MAX_SUBSTRING_LENGTH}, length({text_col}) - _start + 1))) AS _length",
        )
        .selectExpr("*", f"substr({text_col}, _start, _length) AS _piece")
        .filter(f"instr({text_col}, _piece) = _start")
        .select(*texts.columns, F.xxhash64("_piece").alias("_piece"))
    )
    hashed_patterns = patterns.withColumn(
        "_piece", F.xxhash64(F.right(pattern_col, F.lit(_MAX_SUBSTRING_LENGTH)))
    )
    n_bytes = (
        patterns.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    strategy = "broadcast" if n_bytes <= max_broadcast_bytes else "merge"
    return (
        substrings.join(hashed_patterns.hint(strategy), "_piece")
        .filter(F.contains(text_col, pattern_col))
        .drop("_piece")
    )


def _with_trigrams_by_rarity(names: DataFrame) -> DataFrame:
    """Add ``grams``: each name's distinct trigrams, sorted by ascending frequency across all names."""
    grams = (
        materialize(_repartition_names(names))
        .selectExpr(
            "*",
            "' ' || name || ' ' AS padded",
            "explode(sequence(1, length(name))) AS start",
        )
        .selectExpr("*", "substr(padded, start, 3) AS gram")
        .filter("instr(padded, gram) = start")
    )
    with_counts = skew_join(
        grams, grams.groupBy("gram").count().hint("shuffle_hash"), ["gram"]
    )
    # Repartition first: map-side partial aggregation gains nothing with so few trigrams per name.
    by_name = with_counts.repartition(
        shuffle_partitions(names.sparkSession), "name"
    ).groupBy(*names.columns)
    return by_name.agg(
        F.expr("sort_array(collect_list(struct(count, gram))).gram AS grams")
    )


def _signature_sizes(threshold: float) -> list[tuple[int, int, int]]:
    """Return ``(low, high, k)`` tuples: names with ``low`` to ``high`` trigrams use ``k`` trigrams per signature.

    A larger ``k`` is more selective, but a short name may share fewer than that with its match, and a long
    name would generate too many combinations.
    """
    short_max = int(2 / threshold + 1e-6)
    medium_max = max(short_max, 24)
    long_max = max(short_max, 60)
    return [
        (1, short_max, 1),
        (short_max + 1, medium_max, 3),
        (medium_max + 1, long_max, 2),
        (long_max + 1, 2**31 - 1, 1),
    ]


def _explode_signatures(
    names: DataFrame, size_filter: Column, threshold: float
) -> DataFrame:
    """Emit each ``k``-combination of a name's rarest trigrams, for the signature sizes that pass ``size_filter``.

    Two names that meet the threshold share enough trigrams that the first ``k`` shared ones fall within a prefix
    of length ``reach`` in both. ``at_most`` is an upper bound on their overlap if this combination is those ``k``.
    """
    sizes = ", ".join(
        f"named_struct('low', {low}, 'high', {high}, 'k', {k})"
        for low, high, k in _signature_sizes(threshold)
    )
    return (
        names.selectExpr("name", "grams", "size(grams) AS n", f"inline(array({sizes}))")
        .filter(size_filter & (F.col("k") <= F.col("n")))
        .selectExpr(
            "*", f"int(least(n, n - ceil({threshold}D * n - {_EPSILON}D) + k)) AS reach"
        )
        .selectExpr("*", "explode(sequence(0, reach - k)) AS i")
        .selectExpr(
            "*", "explode(if(k > 1, sequence(i + 1, reach - k + 1), array(i))) AS j"
        )
        .selectExpr(
            "*", "explode(if(k > 2, sequence(j + 1, reach - 1), array(j))) AS l"
        )
        .selectExpr(
            "name",
            "n",
            "xxhash64(low, grams[i], grams[j], grams[l]) AS signature",
            "k + n - 1 - l AS at_most",
        )
    )


def trigram_similarity_join(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs of names whose trigram sets have a Jaccard ``similarity`` of at least ``threshold``.

    Each side must be a single column of distinct names. Candidates come from an equi-join on combinations of
    rare trigrams (prefix filtering), which has no false negatives, and their exact similarity is then computed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    both_sides = (
        left.selectExpr("*", "true")
        .union(right.selectExpr("*", "false"))
        .toDF("name", "is_left")
    )
    names = materialize(_with_trigrams_by_rarity(both_sides))

    left_size_filter = F.expr("n BETWEEN low AND high")
    right_size_filter = F.expr(
        f"n / {threshold}D + {_EPSILON}D >= low AND n * {threshold}D - {_EPSILON}D <= high"
    )
    left_signatures = _explode_signatures(
        names.filter("is_left"), left_size_filter, threshold
    ).alias("one")
    right_signatures = _explode_signatures(
        names.filter("NOT is_left"), right_size_filter, threshold
    ).alias("other")
    min_overlap = f"{threshold / (1 + threshold)}D * (one.n + other.n) - {_EPSILON}D"
    candidates = (
        left_signatures.join(right_signatures.hint("merge"), "signature")
        .filter(f"least(one.at_most, other.at_most) >= {min_overlap}")
        .selectExpr("one.name", "other.name", "one.n + other.n")
        .toDF(*left.columns, *right.columns, "both")
        .distinct()
    )
    overlap = F.size(
        F.array_intersect(trigrams(left.columns[0]), trigrams(right.columns[0]))
    )
    with_overlap = candidates.withColumn("shared", with_pushdown_barrier(overlap))
    scored = with_overlap.select(
        *left.columns, *right.columns, F.expr("shared / (both - shared) AS similarity")
    )
    return scored.filter(F.col("similarity") >= threshold)
