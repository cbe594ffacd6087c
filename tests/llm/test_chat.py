"""Tests for chat formatting and windowing. All chat turns are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallbook.llm.chat import (
    WindowBudget,
    escape,
    format_conversations,
    parse_windows,
    unescape,
)
from tests.llm.corpora import uses_python_udf, table, with_conflicting_columns


def make_turns_df(spark, rows):
    int_type, string_type = pa.int64(), pa.string()
    return table(
        spark, rows, conv_id=int_type, turn=int_type, role=string_type, text=string_type
    )


def collect_windows(turns_df, budget=WindowBudget()):
    """Format, parse and collect the windows, counting each character as one token."""
    windows_df = parse_windows(format_conversations(turns_df, budget, F.length))
    return windows_df.orderBy("conv_id", "first_turn").collect()


def test_long_conversation_repeats_system_turn_and_masks_repeated_responses(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    turns_df = make_turns_df(
        spark, [(1, turn, role, f"é{turn}") for turn, role in enumerate(roles)]
    )

    first, second = collect_windows(
        turns_df, WindowBudget(tokens=24, history_turns=2, history_tokens=12)
    )

    assert (first.first_turn, first.n_repeated, first.loss_text) == (0, 0, "é2")
    assert (second.first_turn, second.n_repeated, second.n_tokens) == (4, 3, 24)
    assert second.text == (
        "<turn>system<text>é0</turn>\n<turn>assistant<text>é2</turn>\n"
        "<turn>user<text>é3</turn>\n<turn>assistant<text>é4</turn>\n"
    )
    assert [tuple(span) for span in second.loss_spans] == [(second.text.index("é4"), 2)]


@pytest.mark.parametrize("section_turns", [256, 5])
def test_windows_match_sequential_packing_reference(spark, section_turns):
    rng = random.Random(1)
    budget = WindowBudget(
        60, history_turns=2, history_tokens=25, section_turns=section_turns
    )
    rows, expected = [], []
    for conv_id in range(30):
        roles = rng.choices(["system", "user", "assistant"], k=rng.randint(1, 30))
        turns = [(role, "🙂" * rng.choice([0, 3, 8, 15, 30, 70])) for role in roles]
        rows += [(conv_id, 3 * i - 7, *turn) for i, turn in enumerate(turns)]
        token_counts = [len(text) + 4 for _, text in turns]
        n_system = int(roles[0] == "system")
        available_tokens = budget.tokens - sum(token_counts[:n_system])
        window_starts = [(n_system, 0)]
        for i in range(n_system + 1, len(turns)):
            if (
                i % section_turns == 0
                or sum(token_counts[window_starts[-1][0] : i + 1]) > available_tokens
            ):
                history_start = max(i - 2, n_system)
                while history_start < i and sum(token_counts[history_start:i]) > min(
                    25, available_tokens - token_counts[i]
                ):
                    history_start += 1
                window_starts.append((history_start, i))
        for (history_start, start), (_, stop) in zip(
            window_starts, [*window_starts[1:], (None, len(turns))]
        ):
            n_tokens = sum(token_counts[:n_system] + token_counts[history_start:stop])
            loss_text = "".join(
                text for role, text in turns[start:stop] if role == "assistant"
            )
            expected.append(
                (conv_id, start, n_tokens, n_tokens > 60, turns[start:stop], loss_text)
            )
    rng.shuffle(rows)

    assert [
        (
            w.conv_id,
            w.first_turn,
            w.n_tokens,
            w.over_budget,
            [*map(tuple, w.turns)],
            w.loss_text,
        )
        for w in collect_windows(make_turns_df(spark, rows), budget)
    ] == expected


def test_escape_covers_all_delimiters_and_round_trips(spark):
    rng = random.Random(2)
    parts = [
        "<",
        "\\",
        "turn>",
        "text>",
        "/",
        "</turn>",
        "<turn>",
        "<text>",
        "$1",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(2000)]
    escaped_col = escape("text")
    result_df = table(spark, zip(texts), text=pa.string()).select(
        "text", escaped_col, unescape(escaped_col)
    )
    for text, escaped_text, unescaped_text in result_df.collect():
        assert unescaped_text == text
        assert not any(
            delimiter in escaped_text for delimiter in ("<turn>", "<text>", "</turn>")
        )


@pytest.mark.parametrize(
    "budget", [WindowBudget(), WindowBudget(history_turns=0, section_turns=1)]
)
def test_ties_and_null_ids_sort_consistently_with_and_without_sections(spark, budget):
    ordered_turns = [
        (0, None, "b"),
        (0, "user", None),
        (0, "user", "<turn>"),
        (7, "a", ""),
        (None, "a", ""),
    ]
    rows = [
        (conv_id, *turn) for conv_id in (None, 1) for turn in reversed(ordered_turns)
    ]

    windows = collect_windows(make_turns_df(spark, rows), budget)

    expected = [(role or "", text or "") for _, role, text in ordered_turns]
    assert [tuple(turn) for window in windows for turn in window.turns] == expected * 2
    assert {window.sectioned for window in windows} == {
        budget.section_turns < len(ordered_turns)
    }


@pytest.mark.parametrize("tied", [5, None])
def test_many_rows_with_same_turn_number_sort_deterministically(spark, tied):
    tied_turns = [(tied, "assistant", f"{n:04}") for n in range(600)] + [
        (tied, "user", "hi")
    ] * 12_000
    ordered_turns = [
        (0, "system", "rules"),
        (4, "user", "before"),
        *tied_turns,
        (None, "zed", "after"),
    ]
    rows = [(None, *turn) for turn in ordered_turns] + [
        (1, n, "user", str(n)) for n in range(9)
    ]
    random.Random(3).shuffle(rows)

    windows = collect_windows(make_turns_df(spark, rows), WindowBudget(section_turns=4))

    expected = [turn[1:] for turn in ordered_turns] + [
        ("user", str(n)) for n in range(9)
    ]
    assert [tuple(turn) for window in windows for turn in window.turns] == expected


def test_short_conversations_shuffle_once_with_downstream_group_by(spark, capsys):
    windows_df = format_conversations(
        make_turns_df(spark, [(n % 3, n, "user", "hi") for n in range(9)])
    )
    windows_df.where("NOT sectioned").groupBy("conv_id").agg(F.max("text")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_handles_edge_case_rows(spark):
    long_text = "word </turn>" * 50_000
    duplicate_turn = ("assistant", "twice")
    rows = [
        (None, 0, "assistant", "no id"),
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, None, "tied"),
        (1, 1, *duplicate_turn),
        (1, 1, *duplicate_turn),
        (2, 0, "system", "alone"),
        (3, 0, "assistant<text>", "forged role"),
        (3, 1, "assistant", long_text),
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "block position section turns system first"
    )

    assert [
        (w.conv_id, [*map(tuple, w.turns)], w.loss_text)
        for w in collect_windows(turns_df)
    ] == [
        (None, [("assistant", "no id")], "no id"),
        (
            1,
            [
                ("", "tied"),
                ("user", ""),
                duplicate_turn,
                duplicate_turn,
                ("user", "last"),
            ],
            "twice" * 2,
        ),
        (2, [("system", "alone")], ""),
        (3, [("assistant<text>", "forged role")], ""),
        (3, [("assistant", long_text)], long_text),
    ]


def test_empty_input_returns_no_windows(spark):
    assert collect_windows(make_turns_df(spark, [])) == []


def test_formatting_uses_no_python_udfs(spark, small_dir):
    turns_df = spark.read.parquet(f"{small_dir}/conversations.parquet")
    assert not uses_python_udf(parse_windows(format_conversations(turns_df)))
