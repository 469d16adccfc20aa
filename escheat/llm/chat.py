"""Build training text from chat event logs, using only built-in Spark functions.

A log has one row per event: ``conv_id``, ``turn`` (the number of the affected message), ``seq`` (the event's sequence
number), ``kind``, ``role`` and ``text``. The event kinds are:

- ``message``, ``edit`` and ``regenerate``: overwrite the message with this text;
- ``delta``: append this streamed text to the message;
- ``delete``: remove the message until one of the first three kinds recreates it.

Many chat products start a new branch on an edit or regeneration and abandon the turns that followed the old text.
Pass such logs through ``filter_current_branch`` first, so that no reply is paired with a message from another branch.

The log is shuffled once, by conversation. Very long conversations are split into parts of consecutive turns to spread
them across tasks and bound row size. If too many messages share a turn or have a null turn, they are ranked across
tasks and their part is split further into pieces. Concatenating the rows' texts in order gives the full conversation.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escheat.llm.frames import PassthroughColumns
from escheat.operators.joins import skew_join
from escheat.operators.ranking import running_total
from escheat.scratch import materialize

BRANCHING_KINDS = ("edit", "regenerate")
REPLACING_KINDS = ("message", *BRANCHING_KINDS)
TURNS_PER_PART = 256
# Control tokens of common chat models, escaped so that message text cannot inject them.
RESERVED_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message")
_MESSAGE_SORT_COLUMNS = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of every
    marker or ``reserved`` token. The escaping is lossless and leaves no control token intact.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = RESERVED_TOKENS
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self._controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        markers = (self.turn_start, self.role_end, self.turn_end)
        suffixes = [marker[i:] for marker in markers for i in range(1, len(marker))]
        if sum(marker in other for marker in markers for other in markers) > 3 or any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        ):
            raise ValueError("markers must not contain or overlap one another")

    @property
    def _controls(self) -> list[str]:
        return sorted({self.turn_start, self.role_end, self.turn_end, *self.reserved})

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self._controls
        )
        # Most characters cannot start a control token, so a character-class lookahead avoids trying each alternative.
        first_chars = re.escape(
            "".join(sorted({"\\", *(token[0] for token in self._controls)}))
        )
        return F.regexp_replace(
            text, rf"(?=[{first_chars}])(?:\\|{'|'.join(patterns)})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the ``role`` and ``text`` of each turn."""

        def parse_turn(rendered: Column) -> Column:
            fields = F.split(
                F.substr(rendered, F.lit(len(self.turn_start) + 1)),
                re.escape(self.role_end),
                2,
            )
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each span in the loss mask."""

        def extract_spans(content: Column) -> Column:
            def slice_span(span: Column) -> Column:
                return F.substr(
                    content,
                    span["start_byte"] + 1,
                    span["end_byte"] - span["start_byte"],
                ).cast("string")

            return F.transform(loss_spans, lambda span: self.unescape(slice_span(span)))

        # Byte offsets avoid scanning from the start, and the array wrapper makes Spark cast the text only once.
        return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def _part(turns_per_part: int) -> Column:
    return F.expr(f"(turn - pmod(turn, {turns_per_part})) div {turns_per_part} AS part")


def find_split_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each ``conv_id`` that spans multiple parts or has more than ``turns_per_part`` events.

    Any other conversation fits in a single output row.
    """
    part = F.struct(_part(turns_per_part))
    is_split = (F.min(part) != F.max(part)) | (F.count("*") > turns_per_part)
    return (
        events.groupBy("conv_id")
        .agg(is_split.alias("is_cut"))
        .filter("is_cut")
        .drop("is_cut")
    )


def filter_current_branch(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Drop events invalidated by a later edit or regeneration of an earlier turn, preserving all columns.

    ``seq`` must order events across the whole conversation. A null ``seq`` counts as earliest, and a tie does not count
    as earlier. Events with a null turn are always kept and never invalidate others. Branch points are computed without
    the texts: one row per part holds its own branch points and the latest ``seq`` among those of earlier parts.
    """
    passthrough = PassthroughColumns(events)
    log = passthrough.showing("conv_id", "turn", "seq", "kind").withColumn(
        "part", _part(turns_per_part)
    )
    branch_seq = F.max(F.when(F.col("kind").isin(*BRANCHING_KINDS), F.col("seq")))
    turns = (
        log.filter("turn IS NOT NULL")
        .groupBy("conv_id", "part", "turn")
        .agg(branch_seq.alias("seq"))
    )
    parts = turns.groupBy("conv_id", "part").agg(
        F.expr("collect_list(struct(turn, seq)) FILTER (WHERE seq IS NOT NULL) AS own"),
        F.expr("max(seq) AS latest"),
    )
    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    branch_points = parts.withColumn("inherited", F.max("latest").over(preceding_parts))
    branch_points = materialize(
        branch_points.filter("latest IS NOT NULL OR inherited IS NOT NULL")
    )
    last_branch_seq = F.expr(
        "greatest(inherited, array_max(filter(own, point -> point.turn < turn).seq))"
    )
    joined = skew_join(
        log, branch_points, ["conv_id", "part"], "left", nulls_equal=True
    )
    return passthrough.restore(
        joined.filter(last_branch_seq.isNull() | (F.col("seq") >= last_branch_seq))
    )


def _select_known_events(
    events: DataFrame, turns_per_part: int, message_key: str | None
) -> DataFrame:
    return events.filter(
        F.col("kind").isin(*REPLACING_KINDS, "delta", "delete")
    ).select(
        "conv_id",
        _part(turns_per_part),
        "turn",
        (F.col(message_key) if message_key else F.lit(0)).alias("message"),
        "role",
        F.expr(
            "struct(seq, kind = 'delta' AS is_delta, kind, coalesce(text, '') AS text) AS event"
        ),
    )


def _reduce_to_messages(log: DataFrame) -> DataFrame:
    newest_first = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        F.desc("event"), F.desc("role")
    )
    later_events = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    ranked = log.withColumns(
        {
            "is_void": F.count_if(~F.col("event.is_delta")).over(later_events) > 0,
            "age": F.row_number().over(newest_first),
        }
    )
    messages = ranked.groupBy(*_MESSAGE_KEY).agg(
        F.expr(
            "coalesce(min_by(role, age) FILTER (WHERE role IS NOT NULL), '') AS role"
        ),
        F.expr("sort_array(collect_set(event) FILTER (WHERE NOT is_void)) AS events"),
    )
    active_messages = messages.filter("events[0].kind != 'delete'")
    return active_messages.selectExpr(
        *_PART_KEY, "turn", "role", "array_join(events.text, '') AS text"
    )


def reconstruct_messages(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    message_key: str | None = None,
) -> DataFrame:
    """Replay an event log into its final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Events may arrive out of order and are deduplicated. A null ``seq`` sorts first. Within the same ``seq``, deltas
    sort last, and remaining ties are broken by kind, then text. A message may consist of deltas alone. Events with a
    null or unknown kind are ignored, as are extra columns. The latest non-null role is used. Null texts and roles
    become empty strings, and a null ``conv_id`` or ``turn`` is a valid key. Superseded events are not held in memory.

    If messages can share a turn, as with parallel tool call results, set ``message_key`` to the column that
    distinguishes them. Null is a valid key there too.
    """
    return _reduce_to_messages(
        _select_known_events(events, turns_per_part, message_key)
    )


def _render_messages(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render one row per ``piece``. Span offsets come from running totals, so each message is measured only once."""
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    escaped = messages.withColumns(
        {"head": header, "body": template.escape(F.col("text"))}
    )
    running_window = (
        Window.partitionBy(*_PART_KEY, "piece")
        .orderBy(*_MESSAGE_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = {}
    for suffix, length_fn in (("", F.length), ("_byte", F.octet_length)):
        turn_end_length = length_fn(F.lit(template.turn_end))
        end = (
            F.sum(length_fn("head") + length_fn("body") + turn_end_length).over(
                running_window
            )
            - turn_end_length
        )
        offsets |= {
            f"start{suffix}": (end - length_fn("body")).cast("int"),
            f"end{suffix}": end.cast("int"),
        }

    turn = F.struct(
        "start", F.concat("head", "body", F.lit(template.turn_end)).alias("written")
    )
    span = F.when(F.col("role").isin(*template.trained_roles), F.struct(*offsets))
    pieces = escaped.withColumns(offsets).groupBy(*_PART_KEY, "piece")
    return pieces.agg(
        F.count("*").cast("int").alias("n_turns"),
        F.array_join(F.sort_array(F.collect_list(turn))["written"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def _render_parts(
    df: DataFrame, to_messages: Callable[[DataFrame], DataFrame], template: ChatTemplate
) -> DataFrame:
    return _render_messages(
        to_messages(df.repartition(*_PART_KEY)).withColumn(
            "piece", F.lit(0).cast("long")
        ),
        template,
    )


def _render_with_skew_handling(
    df: DataFrame,
    n_messages: Column,
    to_messages: Callable[[DataFrame], DataFrame],
    template: ChatTemplate,
    max_messages: int,
) -> DataFrame:
    """Render parts, splitting those with more than ``max_messages`` by rank so no single task has to hold them."""
    part_sizes = df.groupBy(*_PART_KEY).agg(n_messages.alias("n"))
    skewed_keys = materialize(part_sizes.filter(F.col("n") > max_messages).drop("n"))
    if skewed_keys.isEmpty():
        return _render_parts(df, to_messages, template)
    regular_df, skewed_df = (
        skew_join(df, skewed_keys, _PART_KEY, how, nulls_equal=True)
        for how in ("anti", "semi")
    )
    with_ids = materialize(
        to_messages(skewed_df).withColumn("copy", F.monotonically_increasing_id())
    )
    ranked = running_total(
        with_ids.withColumn("count", F.lit(1)),
        [*_MESSAGE_SORT_COLUMNS, "copy"],
        _PART_KEY,
    )
    pieces = _render_messages(
        ranked.withColumn("piece", F.expr(f"before div {max_messages}")), template
    )
    return _render_parts(regular_df, to_messages, template).unionByName(pieces)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render a table of final messages (``conv_id``, ``turn``, ``role``, ``text``), ordered by turn, role and text.

    Each row is one message, and duplicates are kept. Null texts and roles become empty strings, null turns form their
    own part, and extra columns are ignored. Each output row holds at most ``turns_per_part`` messages.

    Returns:
        One row per ``conv_id``, ``part`` and ``piece``, with ``n_turns``, the ``formatted`` text and ``loss_spans``.
        Each span covers the escaped text of one turn by a trained role: ``start`` and ``end`` are zero-based code
        point offsets, and ``start_byte`` and ``end_byte`` are UTF-8 byte offsets.
    """
    content_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    messages = turns.select("conv_id", _part(turns_per_part), "turn", *content_cols)
    return _render_with_skew_handling(
        messages, F.count("*"), lambda df: df, template, turns_per_part
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    message_key: str | None = None,
) -> DataFrame:
    """Apply the equivalent of ``reconstruct_messages`` followed by ``format_turns``, shuffling the texts only once.

    An empty log, or a conversation whose messages are all deleted, produces no rows.
    """
    log = _select_known_events(events, turns_per_part, message_key)
    if message_key is None:
        return _render_parts(log, _reduce_to_messages, template)
    return _render_with_skew_handling(
        log,
        F.count_distinct(F.xxhash64("turn", "message")),
        _reduce_to_messages,
        template,
        turns_per_part,
    )
