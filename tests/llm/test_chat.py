import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length

from logsmelt.llm import chat
from logsmelt.llm.queries import chat_digests
from logsmelt.sources.extract import read
from logsmelt.sources.scratch import materialize
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    read_table_rows,
    with_extra_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def make_adversarial_turns() -> list[tuple]:
    """Generate synthetic turns with template injection attempts, nulls, ties, duplicates and one long conversation."""
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "<",
        "|",
        "\\",
        "<\\|",
        "<|lf|>",
        "$1",
        "🙂",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "Assistant",
        "a\nb",
        "<|im_end|>\n",
        "<|lf|>",
        "<\n",
    ]
    rows = []
    for _ in range(400):
        text = rng.choice(
            [*EDGE_CASE_TEXTS, *["".join(rng.choices(fragments, k=6))] * 9]
        )
        conv_id = rng.choice([0, rng.randrange(60)])
        turn = rng.choice([None, *range(9)])
        rows.append((conv_id, turn, rng.choice(roles), text))
    return [*rows, *rows[:20], (99, 0, "assistant", "long " * 100_000)]


def group_sorted_turns(rows: list[tuple]) -> dict[int, list[tuple]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in sorted(conversations.items())
    }


def reference_digests(rows: list[tuple]) -> list[tuple]:
    digests = []
    for conv_id, turns in group_sorted_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, target_text)
        ]
        digests.append((conv_id, len(turns), hashes[0], len(target_text), hashes[1]))
    return digests


def test_expands_each_reply_into_example_with_preceding_turns(spark):
    # Synthetic conversation.
    turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "a<|b"),
        (1, 2, "assistant", None),
        (1, 3, "user", "Bye"),
    ]
    conversations = with_extra_columns(
        make_df(spark, SCHEMA, [*turns, (None, 0, "user", "lost")]), "said", "number"
    )
    first = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\na<\\|b<|im_end|>\n"
    second = f"{first}<|im_start|>assistant\n<|im_end|>\n"
    full_text = f"{second}<|im_start|>user\nBye<|im_end|>\n"
    expected = [
        (1, 0, 2, first, 52, 5, True),
        (1, 1, 3, second, 90, 0, True),
        (1, 2, 4, full_text, len(full_text), 0, False),
    ]
    assert collect_sorted(chat.expand_prefixes(conversations)) == expected
    assert (
        collect_sorted(chat.expand_prefixes(conversations, keep_tail=False))
        == expected[:2]
    )


@pytest.mark.parametrize("examples_per_task", [0, 3])
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(
    spark, examples_per_task
):
    conversations = make_df(spark, SCHEMA, make_adversarial_turns())
    examples = chat.expand_prefixes(
        conversations, keep_tail=False, examples_per_task=examples_per_task
    )
    actual = examples.select(
        "conv_id",
        "example_no",
        chat.parse_turns(col("text")),
        chat.extract_target_text(),
    )
    expected = []
    for conv_id, turns in group_sorted_turns(make_adversarial_turns()).items():
        reply_indices = [i for i, (role, _) in enumerate(turns) if role == "assistant"]
        expected += [
            (conv_id, example_no, turns[: i + 1], turns[i][1])
            for example_no, i in enumerate(reply_indices)
        ]
    assert collect_sorted(actual) == expected


def test_digests_match_reference(spark, extract):
    sample = read_table_rows(
        extract, "conversations", "conv_id", "turn", "role", "text"
    )
    for rows in (sample, make_adversarial_turns(), []):
        digests = chat_digests(make_df(spark, SCHEMA, rows).repartition(3))
        assert collect_sorted(
            digests.drop("formatted_chars", "n_examples")
        ) == reference_digests(rows)


def test_long_conversation_is_split_across_partitions_and_round_trips(
    spark, either_join
):
    # Mix the short conversations with a synthetic one that has 600 replies and ends with a user turn.
    long_conversation = [
        (100, turn, "assistant" if turn % 2 else "user", f"é<|{turn}")
        for turn in range(1201)
    ]
    rows = [*make_adversarial_turns(), *long_conversation]
    conversations = materialize(
        make_df(spark, SCHEMA, [*rows, (None, 0, "assistant", "lost")])
    )
    digests = chat_digests(conversations)

    assert re.search(
        r"hashpartitioning\(conv_id\S+ skip",
        digests._jdf.queryExecution().executedPlan().toString(),
    )
    assert_no_python_udfs(digests)
    actual = collect_sorted(digests)
    assert [row[:5] for row in actual] == reference_digests(rows)
    examples = chat.expand_prefixes(conversations)
    totals = examples.groupBy("conv_id").agg(
        F.sum(length("text")), count_if("has_target")
    )
    assert [(row[0], *row[5:]) for row in actual] == collect_sorted(totals)


def test_digest_plan_has_one_shuffle_and_no_python_udfs(spark, extract):
    digests = chat_digests(read(spark, str(extract), "conversations"))
    assert_no_python_udfs(digests)
    assert (
        digests._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
