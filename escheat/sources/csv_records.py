"""Split CSV files into records in parallel, with support for multiline quoted fields.

A task that starts in the middle of a file can't know whether it starts inside quotes, so the end state of each block
of lines is computed for both start states (Ge et al., 2019). Composing these transitions within each split, and then
over one row per split, resolves the actual state. Only records that cross a block boundary need to be reassembled.
A block in which a record ends counts as one "cut". All fragments of a cross-block record have the same number of
preceding cuts, which serves as their grouping key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from escheat.scratch import materialize

MAX_RECORD_BYTES = 256 << 20
# Spark reads materialized blocks in batches of 4,096 rows.
_BLOCK_BYTES = 8 << 10
# A quote only opens a quoted field at the start of the field. Elsewhere outside quotes it is a literal character.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))(?:[^;\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf'[^"\r\n]++|{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+'
_COMPLETE_RECORDS_PATTERN = rf"^(?:(?:{_RECORD_PATTERN})\r?\n)*+\z"
_FIRST_RECORD_PATTERN = rf"^(?:[ \t\r]*+\n)*+(?:{_RECORD_PATTERN})\r?\n"
# Matches a non-blank record, or the incomplete record at the end of a block.
_FRAGMENT_PATTERN = rf"(?dms)^(?![ \t\r]*+\n)({_RECORD_PATTERN}|.+)\r?\n"
_SPLIT_KEYS = ["file", "split"]
# Maps each transition column to its start state (True = inside quotes). The column holds the resulting end state.
_QUOTE_TRANSITIONS = {"from_outside": False, "from_inside": True}


def _compose_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``_QUOTE_TRANSITIONS`` columns with the cumulative transition up to and including that row.

    A transition preserves, flips or sets the quote state, so the result depends only on the last one that sets it
    and the parity of the flips since then.
    """
    (from_outside, from_inside), running_window = map(
        F.col, _QUOTE_TRANSITIONS
    ), window.rowsBetween(Window.unboundedPreceding, 0)
    parity_df = df.withColumn(
        "flipped", F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    )
    last_set = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("flipped")),
        ignorenulls=True,
    ).over(running_window)
    end_states = {
        name: F.coalesce(last_set, F.lit(start)) != F.col("flipped")
        for name, start in _QUOTE_TRANSITIONS.items()
    }
    return parity_df.withColumns(end_states).drop("flipped")


def _join_lines(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), b"\n"
    )


def _pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines with the same ``origin`` into blocks, each keeping its first line's position.

    Only lines containing a quote can change a block's end state, so they are also returned separately in ``quoting``.
    """
    for batch in filter(len, batches):
        lines = batch["text"]
        has_quote = pc.match_substring(batch["text"], '"')
        block_ids = (
            np.cumsum(pc.binary_length(lines).to_numpy() + 1, dtype=np.int64)
            // _BLOCK_BYTES
        )
        offsets = np.r_[
            0,
            np.flatnonzero(np.diff(block_ids) | np.diff(batch["origin"].to_numpy()))
            + 1,
            len(batch),
        ]
        quote_lines = _join_lines(
            lines.filter(has_quote), np.flatnonzero(has_quote).searchsorted(offsets)
        )
        blocks = batch.drop_columns("text").take(offsets[:-1])
        yield blocks.append_column("text", _join_lines(lines, offsets)).append_column(
            "quoting", quote_lines
        )


def _add_boundary_context(column_name: str, starts_inside: Column) -> Column:
    """Append the final newline to a block's text, and prepend an opening quote if it starts inside quotes."""
    return F.concat(
        F.when(starts_inside, '"').otherwise(""),
        F.col(column_name).cast("string"),
        F.lit("\n"),
    )


def _compute_block_states(text_df: DataFrame, file_key: Column) -> DataFrame:
    """Pack lines into blocks and compute the cumulative ``_QUOTE_TRANSITIONS`` within each split.

    For each split start state, ``began_*`` is whether the block starts inside quotes and ``cuts_*`` is the running
    count of cuts, including this block.
    """
    lines_df = text_df.select(
        file_key.alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("origin"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("text"),
    )
    window = Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    block_columns = {}
    running_counts = {}
    for name, start in _QUOTE_TRANSITIONS.items():
        block_columns[name] = ~_add_boundary_context("quoting", F.lit(start)).rlike(
            _COMPLETE_RECORDS_PATTERN
        )
        block_columns[f"cuts_{name}"] = _add_boundary_context(
            "quoting" if start else "text", F.lit(start)
        ).rlike(_FIRST_RECORD_PATTERN)
        has_record_end = F.when(
            F.col(f"began_{name}"), F.col("cuts_from_inside")
        ).otherwise(F.col("cuts_from_outside"))
        running_counts[f"cuts_{name}"] = F.count_if(has_record_end).over(window)
    start_states = {
        f"began_{name}": F.lag(name, 1, start).over(window)
        for name, start in _QUOTE_TRANSITIONS.items()
    }
    blocks_df = lines_df.mapInArrow(
        _pack_lines, lines_df.withColumn("quoting", F.col("text")).schema
    ).withColumns(block_columns)
    return (
        _compose_transitions(blocks_df, window)
        .withColumns(start_states)
        .withColumns(running_counts)
    )


def _select_by_start_state(prefix: str = "") -> Column:
    return F.when(F.col("starts_inside"), F.col(f"{prefix}from_inside")).otherwise(
        F.col(f"{prefix}from_outside")
    )


def _resolve_split_start_states(
    blocks_df: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Compute whether each split ``starts_inside`` quotes, and the number of cuts ``before`` it in its file."""
    last_values = [
        F.max_by(name, "place").alias(name)
        for transition in _QUOTE_TRANSITIONS
        for name in (transition, f"cuts_{transition}")
    ]
    splits_df = blocks_df.groupBy(*_SPLIT_KEYS).agg(
        *last_values, F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    window = Window.partitionBy("file").orderBy("split")
    cut_count = _select_by_start_state("cuts_")
    states_df = _compose_transitions(splits_df, window).withColumn(
        "starts_inside", F.lag("from_outside", 1, False).over(window)
    )
    states_df = states_df.withColumn(
        "before", F.sum(cut_count).over(window) - cut_count
    )
    unterminated_bytes = F.sum(F.when(cut_count == 0, F.col("bytes"))).over(
        Window.partitionBy("file", "before")
    )
    message = F.concat(
        F.lit(f"a quote stays open for over {max_record_bytes} bytes in "),
        F.col("file").cast("string"),
    )
    preceding_cuts = F.when(
        unterminated_bytes > max_record_bytes, F.raise_error(message)
    ).otherwise(F.col("before"))
    return states_df.select(
        *_SPLIT_KEYS, "starts_inside", preceding_cuts.alias("before")
    )


def _extract_record_fragments(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into record fragments, each with its count of preceding ``cuts`` and an ``is_whole`` flag."""
    fragments = F.regexp_extract_all(
        _add_boundary_context("text", F.col("resumes")), F.lit(_FRAGMENT_PATTERN)
    )
    # Exploding a single-element array stops Spark from re-evaluating the regex for every reference to its result.
    fragments_df = blocks_df.withColumn(
        "pieces", F.explode(F.array(fragments))
    ).withColumn("last", F.size("pieces") - 1)
    return fragments_df.select(
        "*", F.posexplode("pieces").alias("rank", "piece")
    ).selectExpr(
        *_SPLIT_KEYS,
        "place",
        "cuts - int(rank = 0 AND (last > 0 OR NOT goes_on)) AS cuts",
        "if(resumes AND rank = 0, substr(piece, 2), piece) AS piece",
        "NOT (resumes AND rank = 0 OR goes_on AND rank = last) AS is_whole",
    )


def split_records(
    text_df: DataFrame, file_key: Column, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Split semicolon-delimited files into records, given a text scan with LF as its only line separator.

    Blank lines between records are skipped, and line breaks inside quotes are preserved. An unclosed quote consumes
    the rest of its file; the read fails if a quote spans whole splits totalling more than ``max_record_bytes``.
    The lines are shuffled by split and materialized once, since Spark may choose different splits on a rescan.

    Returns:
        Columns ``file`` (the value of ``file_key``, which must be unique per file), ``is_first`` (whether the
        record is the first in its file) and ``record``.
    """
    blocks_df = materialize(_compute_block_states(text_df, file_key))
    resolved_df = blocks_df.join(
        materialize(_resolve_split_start_states(blocks_df, max_record_bytes)),
        _SPLIT_KEYS,
    )
    cut_count = F.col("before") + _select_by_start_state("cuts_")
    resolved_df = resolved_df.withColumns(
        {
            "resumes": _select_by_start_state("began_"),
            "goes_on": _select_by_start_state(),
            "cuts": cut_count,
        }
    )

    partial_df = _extract_record_fragments(
        resolved_df.filter("resumes OR goes_on")
    ).filter("NOT is_whole")
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split", "place", "piece"))
    )["piece"]
    reassembled_df = partial_df.groupBy("file", "cuts").agg(
        F.array_join(sorted_fragments, "\n").alias("record")
    )
    records_df = reassembled_df.union(
        _extract_record_fragments(resolved_df)
        .filter("is_whole")
        .select("file", "cuts", "piece")
    )
    return records_df.selectExpr("file", "cuts = 0 AS is_first", "record")
