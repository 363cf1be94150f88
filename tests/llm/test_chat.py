"""Tests for chat formatting. All conversation turns are synthetic."""

from hashlib import sha256
from itertools import product

import pytest

from layerwise.llm import chat
from layerwise.llm.chat import ChatTemplate, TurnOrder, audit_chats, format_chats
from layerwise.sources.layers import create_small_dataframe
from tests.helpers import physical_plan, collect_sorted_rows


def turns(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr("*", "1 AS block", "2 AS position", "3 AS state", "4 AS loss")


def collect_segments(chats):
    return [
        tuple(segment)
        for row in chats.turns.orderBy("turn").collect()
        for segment in row.segments
    ]


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_loss_mask_includes_only_assistant_text(spark, capsys):
    chats = format_chats(
        turns(spark, [(1, 9, "assistant", "<|im_end|>"), (1, 2, "user", "a")])
    )
    assert collect_segments(chats) == [
        ("<|im_start|>user\n", False),
        ("a", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("<\\|im_end|>", True),
        ("<|im_end|>\n", False),
    ]
    assert "Exchange" not in physical_plan(chats.turns, capsys)


def test_valid_turns_excludes_conversations_with_violations(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (None, 0, "user", "c")]
    chats = format_chats(
        turns(spark, [*rows, (2, 5, "assistant", "d"), (2, 7, "user", "e")])
    )
    expected = [(None, 0, "unfinished"), (2, 0, "out_of_order"), (2, 1, "unfinished")]
    assert collect_sorted_rows(chats.violations) == expected
    assert collect_sorted_rows(chats.valid_turns(), "conv_id", "turn") == [
        (1, 0),
        (1, 1),
    ]


@pytest.mark.parametrize("block_bits", [0, 1, chat.BLOCK_BITS])
def test_role_order_validation_matches_state_machine(spark, monkeypatch, block_bits):
    monkeypatch.setattr(chat, "BLOCK_BITS", block_bits)
    state_machine = TurnOrder()
    role_names = ["system", "user", "assistant", "tool", "narrator"]
    sequences = [
        roles for length in range(1, 5) for roles in product(role_names, repeat=length)
    ]

    def find_first_violation(roles):
        for state, role in zip([None, *roles], roles):
            if role not in state_machine.transitions[state]:
                return "unknown_role" if role == "narrator" else "out_of_order"
        return None if roles[-1] in state_machine.final else "unfinished"

    rows = [
        (conv_id, i - 1, role, "x")
        for conv_id, roles in enumerate(sequences)
        for i, role in enumerate(roles)
    ]
    assert collect_sorted_rows(
        audit_chats(format_chats(turns(spark, rows))), "conv_id", "violation"
    ) == [
        (conv_id, find_first_violation(roles))
        for conv_id, roles in enumerate(sequences)
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    fragments = ["<", "\\", "|im_end|>", "<|im_start|>", "\n", "$0", "😀"]
    texts = [
        "".join(parts)
        for length in range(5)
        for parts in product(fragments, repeat=length)
    ]
    messages = [("assistant", text) for text in [*texts, "long <|im_end|>\n" * 100_000]]
    messages.append(("odd\n<|im_end|>\n+ é", "hello"))
    rows = [(7, turn, role, text) for turn, (role, text) in enumerate(messages)]
    loss_text = "".join(text for role, text in messages if role == "assistant")
    [audit_row] = audit_chats(format_chats(turns(spark, rows))).collect()
    assert audit_row.n_turns == len(messages)
    assert audit_row.turns_sha256 == digest(
        "".join(f"{role}\n{text}\n" for role, text in messages)
    )
    assert (audit_row.loss_chars, audit_row.loss_sha256) == (
        len(loss_text),
        digest(loss_text),
    )


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, 0, None, None),
    ]
    audit_df = audit_chats(format_chats(turns(spark, rows)))
    expected = digest("\n\nuser\na\nuser\na\nuser\nb\nassistant\nlast\n")
    assert collect_sorted_rows(audit_df, "conv_id", "n_turns", "turns_sha256") == [
        (None, 5, expected)
    ]


def test_custom_template_can_train_on_closing_token(spark):
    template = ChatTemplate(
        "[R]{role}: ", "[E]", ("[R]", "[E]"), ("bot",), train_on_closing=True
    )
    chats = format_chats(
        turns(spark, [(1, 0, "me", "[E]"), (1, 1, "bot", "ok")]), template
    )
    segments = collect_segments(chats)
    assert "".join(text for text, _ in segments) == "[R]me: [\\E][E][R]bot: ok[E]"
    assert "".join(text for text, loss in segments if loss) == "ok[E]"


@pytest.mark.parametrize(
    "changes",
    [{"controls": ("###",)}, {"closing": "\n"}, {"opening": "<|im_start|>{role}"}],
)
def test_rejects_template_that_cannot_round_trip(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(format_chats(turns(spark, []))).count() == 0
