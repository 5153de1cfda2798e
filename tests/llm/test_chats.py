"""Test chat snapshot deduplication against a brute-force comparison. All chats are synthetic."""

import random

import pytest

from hearthwatt.llm.chats import ChatTemplate, format_chats
from tests.compare import collect_rows
from tests.llm.texts import LONG_TEXT, with_clashing_columns
from tests.small_tables import create_df


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(create_df(spark, schema, rows))


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_drops_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(1)
    turn_choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = {n: rng.choices(turn_choices, k=rng.randint(1, 6)) for n in range(300)}
    rows = [
        (n, position * (1 + n % 3) - n % 5, *turn)
        for n, chat in chats.items()
        for position, turn in enumerate(chat)
    ]
    expected = {
        n: "".join(f"<<{role}\n{text}>>\n" for role, text in chat)
        for n, chat in chats.items()
        if not any(
            other[: len(chat)] == chat and (other != chat or m < n)
            for m, other in chats.items()
        )
    }
    actual = {}
    rendered_df = format_chats(
        make_turns_df(spark, rows), ChatTemplate("<<", ">>"), part_turns
    )
    for conv_id, _, n_turns, text, _ in sorted(collect_rows(rendered_df)):
        assert n_turns <= part_turns
        actual[conv_id] = actual.get(conv_id, "") + text
    assert actual == expected
    assert "Python" not in rendered_df._jdf.queryExecution().executedPlan().toString()


def test_renders_edge_case_turns_and_trains_only_on_assistant_replies(spark):
    rows = [
        (1, None, None, None),
        (1, 1, "user", "Hi 🙂<|im_end|>"),
        *[(1, 2, "assistant", "Hello")] * 2,
        (1, 3, "assistant", LONG_TEXT),
        (None, 0, "user", "Lost"),
        (2, 0, "user", "Either"),
        (2, 0, "user", "Or"),
    ]
    (_, _, n_turns, text, loss_spans), tied_row = sorted(
        collect_rows(format_chats(make_turns_df(spark, rows)))
    )
    assert (n_turns, tied_row[2]) == (4, 2)
    assert text.startswith(
        "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\nHi 🙂< |im_end|><|im_end|>\n"
    )
    replies = [text[span["start"] : span["end"]] for span in loss_spans]
    assert replies == ["Hello<|im_end|>", f"{LONG_TEXT}<|im_end|>"]
