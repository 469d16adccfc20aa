"""Align tokens between two tokenizers, as needed to distill a model into a new vocabulary.

Alignment runs within each partition. Only id pair counts and one narrow row per document are shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escheat.llm.arrow_texts import iter_text_slices
from escheat.llm.frames import PassthroughColumns
from escheat.llm.texts import as_valid_text
from escheat.llm.token_windows import ALIGNMENT, align_texts
from escheat.llm.vocabularies import TokenizerFile
from escheat.operators.joins import skew_join
from escheat.scratch import materialize

MEMO_BYTES = 1 << 20
MAX_BROADCAST_PAIRS = 2_000_000
_ID_PAIR_COLUMNS = ["a_id", "b_id"]


def align_tokens(
    docs: DataFrame,
    tokenizer_a: TokenizerFile,
    tokenizer_b: TokenizerFile,
    memo_bytes: int = MEMO_BYTES,
) -> DataFrame:
    """Encode each document's full ``text``, prefixed with a space, with both tokenizers and align the tokens.

    A text has no tokens if it is null or empty, or if either tokenizer's token bytes don't round-trip to it, as happens
    when it contains SentencePiece's whitespace marker. Invalid UTF-8 is decoded as U+FFFD. Identical texts get identical
    alignments. The cache of aligned windows is reset after every ``memo_bytes`` of text, which bounds its size without
    affecting results.

    Returns:
        ``docs`` with ``a_ids`` and ``b_ids``; ``groups``, the token counts ``n_a`` and ``n_b`` of each span between
        token boundaries shared by both tokenizers; ``grouped_ids``, the same groups formatted like ``1,2|7;3|8,9``;
        ``links``, the 0-based positions ``a`` and ``b`` of every pair of tokens that overlap by at least one byte; and
        ``id_pairs``, the distinct ``a_id`` and ``b_id`` pairs of those links with their count ``n_links``.
    """
    broadcast_files = docs.sparkSession.sparkContext.broadcast(
        (tuple(tokenizer_a), tuple(tokenizer_b))
    )

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in ALIGNMENT.items())
    )
    def align_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizers = [TokenizerFile(*file).load() for file in broadcast_files.value]
        return (
            align_texts(texts, *tokenizers)
            for batch in batches
            for texts in iter_text_slices(batch, memo_bytes)
        )

    passthrough = PassthroughColumns(docs)
    aligned_df = passthrough.rows.withColumn(
        "alignment", align_udf(as_valid_text(passthrough["text"]))
    )
    return passthrough.restore(aligned_df.select("*", "alignment.*"), *ALIGNMENT)


def count_id_pairs(aligned_df: DataFrame) -> DataFrame:
    """Build the corpus translation table: the ``count`` of rows that link each ``a_id`` and ``b_id``.

    ``is_best`` flags the highest count per ``a_id``, including ties. Duplicate rows are each counted.
    """
    counts_df = (
        aligned_df.select(F.inline("id_pairs")).groupBy(_ID_PAIR_COLUMNS).count()
    )
    # Each window partition has at most one row per id in the second vocabulary.
    return counts_df.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Score each document by how frequent its links are across the corpus, based on its ``id_pairs``.

    The input is materialized once, so drop unneeded columns first. The ``count_id_pairs`` table is broadcast if it
    has at most ``max_broadcast_pairs`` rows; otherwise a shuffle join is used.

    Returns:
        ``aligned_df`` with ``n_best``, the number of links whose pair is the most frequent for its ``a_id``, and
        ``count_sum``, the sum of the pair counts over all its links. Both are 0 where ``id_pairs`` is null or empty.
    """
    passthrough = PassthroughColumns(aligned_df)
    # Materialize the generated row ids before using them, so a task retry can't change them.
    indexed_df = materialize(
        passthrough.rows.withColumn("row", F.monotonically_increasing_id())
    )
    pairs_df = indexed_df.select("row", passthrough["id_pairs"].alias("id_pairs"))
    counts_df = materialize(count_id_pairs(pairs_df))
    links_df = pairs_df.select("row", F.inline("id_pairs"))
    can_broadcast = counts_df.count() <= max_broadcast_pairs
    joined_df = (
        links_df.join(F.broadcast(counts_df), _ID_PAIR_COLUMNS)
        if can_broadcast
        else skew_join(links_df, counts_df, _ID_PAIR_COLUMNS)
    )
    totals_df = joined_df.groupBy("row").agg(
        F.expr("sum(if(is_best, n_links, 0)) AS n_best"),
        F.expr("sum(n_links * count) AS count_sum"),
    )
    scored_df = indexed_df.join(materialize(totals_df), "row", "left").fillna(
        0, ["n_best", "count_sum"]
    )
    return passthrough.restore(scored_df, "n_best", "count_sum")
