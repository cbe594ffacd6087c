"""Format conversations as training windows that fit a token budget.

Each turn is serialized as ``<turn>role<text>text</turn>`` followed by a newline. If a role or text
contains one of these three tags, it is escaped by inserting a backslash after the ``<``, in
addition to any already there. Tags therefore never appear inside a turn, and escaping is reversible.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.documents import let, record
from stallbook.operators.joins import lookup_join
from stallbook.operators.ordered import explode_sequence, running_totals
from stallbook.scratch import materialize

SYSTEM = "system"
ASSISTANT = "assistant"

_TAG_SUFFIX_PATTERN = r"(?=\\*(?:turn|text|/turn)>)"
_TURN_OVERHEAD_TOKENS = 4
_TURN_ORDER = ("turn", "role", "text")
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"

# Skew threshold: a block averaging more rows per turn number is not sorted in a single task.
_ROWS_PER_TURN_NUMBER = 64


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per four letters or digits, one per other symbol."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the size of a window and on how much preceding history it may repeat.

    Long conversations are split into sections of ``section_turns`` turns, packed in separate tasks.
    Each section starts a new window, which includes history and the system turn as usual.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("a section must have more turns than the history")


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Pack ``turns`` (conv_id, turn, role, text) into windows of whole turns.

    Every turn is new in exactly one window. Before its new turns, a window repeats the
    conversation's opening system turn, if any, and as much history as the budget allows. Turns are
    never split: an oversized turn gets its own window, flagged ``over_budget``.

    Each output row has ``conv_id``, ``first_turn`` (zero-based position of the first new turn),
    ``text``, ``n_tokens``, ``n_repeated`` (number of repeated leading turns) and ``loss_spans``
    (zero-based start and length, in code points, of each new assistant text).

    A conversation is ``sectioned`` if it has more turns than a section. All others are shuffled
    once, and their windows can be grouped by ``conv_id`` without another shuffle.

    Turns are ordered by ``turn``, nulls last, then by role and text; duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces no windows.
    """
    turns = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.where(F.col("count") > budget.section_turns).drop("count")
    )
    n_tokens = (count_tokens(escape("text")) + _TURN_OVERHEAD_TOKENS).cast("long")
    short_convs, long_convs = (
        lookup_join(
            turns, long_conv_ids, ["conv_id"], how, nulls_match=True
        ).withColumn("tokens", n_tokens)
        for how in ("left_anti", "left_semi")
    )
    sections = _build_single_sections(short_convs).unionByName(
        _build_sections(_number_turns(long_convs, budget.section_turns), budget)
    )
    return _build_windows(sections, budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text and add its new ``turns`` and its ``loss_text`` as columns."""

    def extract_between(start_tag: str, end_tag: str) -> Column:
        return F.regexp_extract_all("text", F.lit(f"(?s){start_tag}(.*?){end_tag}"), 1)

    def extract_span(span: Column) -> Column:
        return unescape(F.substring("text", span["start"] + 1, span["length"]))

    turns = F.zip_with(
        extract_between("<turn>", "<text>"),
        extract_between("<text>", "</turn>"),
        lambda role, text: record(role=unescape(role), text=unescape(text)),
    )
    return windows.withColumns(
        {
            "turns": F.filter(turns, lambda _, index: index >= F.col("n_repeated")),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span), ""),
        }
    )


def escape(text: Column | str) -> Column:
    return F.regexp_replace(text, "<" + _TAG_SUFFIX_PATTERN, r"<\\")


def unescape(text: Column | str) -> Column:
    return F.regexp_replace(text, r"<\\" + _TAG_SUFFIX_PATTERN, "<")


def _number_turns(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Add ``position`` and ``n_turns`` without sorting a whole conversation in a single task."""
    block_key = ["conv_id", "number"]
    df = turns.withColumn("number", F.expr(f"turn div {turns_per_block}"))
    conv_window = Window.partitionBy("conv_id")
    cumulative_window = conv_window.orderBy(F.asc_nulls_last("number"))
    blocks = materialize(
        df.groupBy(*block_key)
        .count()
        .select(
            *block_key,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("start"),
            F.sum("count").over(conv_window).alias("n_turns"),
            (F.col("count") > _ROWS_PER_TURN_NUMBER * turns_per_block).alias("crowded"),
        )
    )
    skewed_blocks = blocks.where("crowded")
    if skewed_blocks.isEmpty():
        return _number_turns_in_blocks(df, blocks, block_key)
    skewed = lookup_join(df, skewed_blocks, block_key, nulls_match=True)
    non_skewed = lookup_join(
        df, skewed_blocks, block_key, "left_anti", nulls_match=True
    )
    return _number_turns_in_blocks(non_skewed, blocks, block_key).unionByName(
        _number_turns_in_slices(skewed, block_key)
    )


def _number_turns_in_blocks(
    df: DataFrame, blocks: DataFrame, block_key: list[str]
) -> DataFrame:
    # Struct equality is null-safe, so the join and the window function can share a shuffle.
    df, blocks = (
        side.withColumn("block", F.struct(*block_key)) for side in (df, blocks)
    )
    row_number = F.row_number().over(Window.partitionBy("block").orderBy(*_TURN_ORDER))
    return _with_position(df.join(blocks.drop(*block_key), "block"), row_number - 1)


def _number_turns_in_slices(df: DataFrame, block_key: list[str]) -> DataFrame:
    """Count duplicate rows instead of sorting them, then explode them back with their positions."""
    distinct = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    cumulative = running_totals(
        distinct, _TURN_ORDER, {"so_far": F.col("copies")}, block_key
    )
    return _with_position(
        explode_sequence(cumulative, "copies", "copy"), F.expr("so_far - copy")
    )


def _with_position(df: DataFrame, offset_in_block: Column) -> DataFrame:
    position = (F.col("start") + offset_in_block).alias("position")
    return df.select("conv_id", position, "n_turns", "role", "text", "tokens")


def _format_turn(position: Column, message: Column) -> Column:
    """Build a struct of the serialized ``message`` (role, text, tokens) and its packing metadata."""
    header = F.concat(F.lit("<turn>"), escape(message["role"]), F.lit("<text>"))
    body = escape(message["text"])
    return record(
        position=position.cast("long"),
        is_system=(position == 0) & (message["role"] == SYSTEM),
        is_target=message["role"] == ASSISTANT,
        tokens=message["tokens"],
        head_length=F.length(header),
        body_length=F.length(body),
        written=F.concat(header, body, F.lit("</turn>\n")),
    )


def _build_single_sections(turns: DataFrame) -> DataFrame:
    """Collect the sorted ``turns`` of each conversation, which must fit in a single section."""
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(isnull(turn), turn, role, text, tokens)))"
    )
    return turns.groupBy("conv_id").agg(
        F.lit(False).alias("sectioned"),
        F.lit(0).alias("section"),
        F.transform(
            sorted_turns, lambda message, position: _format_turn(position, message)
        ).alias("turns"),
    )


def _build_sections(numbered_turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Collect each section's sorted ``turns``, prefixed with the system turn and prior history."""
    turn = _format_turn(F.col("position"), F.struct("role", "text", "tokens"))
    last_position = F.col("n_turns") - 1
    needed_until = F.when(turn["is_system"], last_position).otherwise(
        F.least(F.col("position") + budget.history_turns, last_position)
    )
    section_ids = F.sequence(
        *(
            F.floor(pos / budget.section_turns)
            for pos in (F.col("position"), needed_until)
        )
    )
    return (
        numbered_turns.select(
            "conv_id", turn.alias("turn"), F.explode(section_ids).alias("section")
        )
        .groupBy("conv_id", "section")
        .agg(
            F.lit(True).alias("sectioned"),
            F.sort_array(F.collect_list("turn")).alias("turns"),
        )
    )


def _build_windows(sections: DataFrame, budget: WindowBudget) -> DataFrame:
    section_start = F.col("section") * budget.section_turns
    sections = (
        sections.withColumn("system", F.filter("turns", lambda turn: turn["is_system"]))
        .withColumn("turns", F.filter("turns", lambda turn: ~turn["is_system"]))
        .withColumn(
            "n_borrowed",
            F.size(F.filter("turns.position", lambda pos: pos < section_start)),
        )
    )
    spans = sections.select("*", F.inline(_window_spans(budget)))

    is_first_window = (F.col("section") == 0) & (F.col("first") == 0)
    window = record(
        first_turn=F.when(is_first_window, 0).otherwise(
            F.expr("get(turns, first).position")
        ),
        turns=F.expr("concat(system, slice(turns, history + 1, stop - history))"),
        n_repeated=F.when(is_first_window, 0).otherwise(
            F.expr("size(system) + first - history")
        ),
    )
    windows = spans.select("conv_id", "sectioned", F.inline(F.array(window)))
    n_tokens = _total(F.col("turns.tokens"))
    return windows.select(
        "conv_id",
        "first_turn",
        F.array_join("turns.written", "").alias("text"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
        "n_repeated",
        _loss_spans(F.col("turns"), F.col("n_repeated")).alias("loss_spans"),
        "sectioned",
    )


def _window_spans(budget: WindowBudget) -> Column:
    """Return a section's windows as indexes: ``history`` start, ``first`` new turn and ``stop``."""
    available_tokens = budget.tokens - _total(F.col("system.tokens"))
    n_turns = F.size("turns")
    n_history = F.col("n_borrowed")

    def pack_turns(token_offsets: Column) -> Column:
        def fits_budget(start: Column, last: Column) -> Column:
            return (
                F.get(token_offsets, last + 1) - token_offsets[start]
                <= available_tokens
            )

        def start_window(first: Column) -> Column:
            valid_starts = F.filter(
                F.sequence(F.greatest(first - budget.history_turns, F.lit(0)), first),
                lambda i: (
                    token_offsets[first] - token_offsets[i] <= budget.history_tokens
                )
                & fits_budget(i, first),
            )
            return record(
                history=F.coalesce(F.array_min(valid_starts), first), first=first
            )

        def add_turn(windows: Column, index: Column) -> Column:
            fits_current = fits_budget(F.element_at(windows, -1)["history"], index)
            return F.when(fits_current, windows).otherwise(
                F.concat(windows, F.array(start_window(index)))
            )

        remaining_indexes = F.array_except(
            F.sequence(n_history, n_turns), F.array(n_history, n_turns)
        )
        return F.aggregate(
            remaining_indexes, F.array(start_window(n_history)), add_turn
        )

    def add_stop_indexes(windows: Column) -> Column:
        return F.transform(
            windows,
            lambda window, index: window.withField(
                "stop", F.coalesce(F.get(windows, index + 1)["first"], n_turns)
            ),
        )

    return let(let(_prefix_sums(F.col("turns.tokens")), pack_turns), add_stop_indexes)


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    def build_spans(offsets: Column) -> Column:
        return F.transform(
            turns,
            lambda turn, index: F.when(
                turn["is_target"] & (index >= n_repeated),
                record(
                    start=offsets[index] + turn["head_length"],
                    length=turn["body_length"],
                ),
            ),
        )

    lengths = F.transform(turns["written"], lambda serialized: F.length(serialized))
    return F.array_compact(let(_prefix_sums(lengths), build_spans)).cast(_SPANS_SCHEMA)


def _prefix_sums(values: Column) -> Column:
    """Return the prefix sums of ``values``, starting with 0 and ending with the total."""
    return F.aggregate(
        values,
        F.expr("array(0L)"),
        lambda sums, value: F.concat(sums, F.array(F.element_at(sums, -1) + value)),
    )


def _total(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda total, value: total + value
    )
