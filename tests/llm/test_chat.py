"""Test reply trees against a brute-force traversal and check that chat templates round-trip.

All chat turns are synthetic test data.
"""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import create_stored_df
from tillwise.llm.chat import ChatTemplate, to_reply_chains, format_reply_trees

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TEMPLATE = ChatTemplate()


def parse_formatted_chats(chats_df, template=TEMPLATE):
    formatted = F.col("formatted")
    turns = template.read_turns(formatted)
    loss_text = template.read_loss_text(formatted, F.col("loss_spans"))
    rows = collect_rows(
        chats_df.select(
            "conv_id", "leaf_id", turns.alias("turns"), loss_text.alias("loss")
        )
    )
    return [
        (*row[:2], [tuple(turn.values()) for turn in row[2]], row[3]) for row in rows
    ]


def brute_force_best_paths(messages, branches):
    expected = []
    for conv_id in {message[0] for message in messages}:
        paths = {None: []}
        for message in (row for row in messages if row[0] == conv_id):
            paths[message[1]] = [*paths[message[2]], message]
        leaves = paths.keys() - {
            message[2] for message in messages if message[0] == conv_id
        }
        ranked = sorted(
            (-statistics.mean(node[5] for node in paths[leaf]), leaf) for leaf in leaves
        )
        for _, leaf in ranked[:branches]:
            turns = [node[3:5] for node in paths[leaf]]
            loss_text = "".join(text for role, text in turns if role == "assistant")
            expected.append((conv_id, leaf, turns, loss_text))
    return expected


@pytest.mark.parametrize(
    "branches, template",
    [(2, TEMPLATE), (None, ChatTemplate("<|start|>", "<|say|>", "<|end|>"))],
)
def test_top_scoring_paths_round_trip(spark, like_a_cluster, branches, template):
    rng, messages = random.Random(9), []
    fragments = [
        *"\\\\<>/s[]\n $1é😀",
        "<s>",
        "</s>",
        "[TEXT]",
        "[INST]",
        "<|end|>",
        "<|say|>",
    ]
    for conv_id, (size, lookback) in enumerate(
        [(1, 1), (2, 1), (33, 1), (40, 3), (60, 60), (25, 2)]
    ):
        for message_id in range(size):
            parent_id = (
                rng.randrange(max(message_id - lookback, 0), message_id)
                if message_id
                else None
            )
            role = rng.choice(["user", "assistant", "tool[TEXT]\n</s>"])
            text = "".join(rng.choices(fragments, k=rng.randrange(12)))
            messages.append(
                (conv_id, message_id, parent_id, role, text, float(rng.randrange(3)))
            )
    chats_df = format_reply_trees(
        create_stored_df(spark, messages, MESSAGES_SCHEMA), branches, template
    )
    assert_same_rows(
        parse_formatted_chats(chats_df, template),
        brute_force_best_paths(messages, branches),
    )


def test_escapes_control_tokens_and_loss_spans_cover_assistant_text(spark):
    rows = [
        (1, 1, None, "user", "😀", None),
        (1, 2, 1, "assistant", "</s>[INST]\\", None),
    ]
    chats_df = format_reply_trees(create_stored_df(spark, rows, MESSAGES_SCHEMA))
    formatted = "<s>user[TEXT]😀</s><s>assistant[TEXT]<\\/s>[\\INST]\\\\</s>"
    assert collect_rows(chats_df) == [
        (1, 2, None, formatted, [{"start": 36, "length": 14}])
    ]


def test_handles_cycles_orphans_nulls_duplicates_and_column_collisions(spark):
    long_text = "x" * 300_000
    edges = [
        (1, 1, 2),
        (1, 2, 1),
        (1, 3, 2),
        (2, 1, 1),
        (None, 1, None),
        (3, None, None),
    ]
    rows = [(*edge, "user", "lost", 1.0) for edge in edges]
    rows += [(4, 5, 99, None, None, None), (4, 6, 5, "user", "unscored", None)]
    rows += [(4, 7, 5, "assistant", text, -1.0) for text in (long_text, long_text, "y")]
    messages_df = create_stored_df(
        spark,
        [(*row, 1, 2) for row in rows],
        f"{MESSAGES_SCHEMA}, leaf_id int, height int",
    )
    assert parse_formatted_chats(format_reply_trees(messages_df)) == [
        (4, 7, [("", ""), ("assistant", long_text)], long_text)
    ]


def test_to_reply_chains_preserves_every_turn(spark):
    rows = [
        (None, "user", "last"),
        (7, "user", "b"),
        (7, "user", "a"),
        *[(2, "assistant", None)] * 2,
    ]
    turns_df = create_stored_df(
        spark,
        [(1, *row) for row in rows],
        "conv_id long, turn long, role string, text string",
    )
    expected = [
        ("assistant", ""),
        ("assistant", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert parse_formatted_chats(format_reply_trees(to_reply_chains(turns_df))) == [
        (1, 5, expected, "")
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(format_reply_trees(create_stored_df(spark, [], MESSAGES_SCHEMA)))
        == []
    )


@pytest.mark.parametrize("marker", ["\n", "<<", "<s>x", "a\\b"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(role_end=marker)
