"""Test thread reconstruction from quoted text. All messages are synthetic."""

import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from faregauge.llm.threads import format_chats, link_replies
from tests.llm.corpus import prose
from tests.support import make_df, physical_plan, collect_sorted_rows, utc

MESSAGES_SCHEMA = "message_id bigint, sent bigint, role string, text string"
TURNS_SCHEMA = "conversation_id bigint, turn bigint, message_id bigint, parent_id bigint, role string, text string"


def quote_text(text):
    return textwrap.indent(text, "> ", lambda _: True)


def test_resolves_parent_for_each_quoting_style(spark):
    question = "Where is the depot? I looked all\nover the harbour."
    cases = {
        1: (question, None, question),
        2: (
            f"On Monday, Kim wrote:\n\n{quote_text(question)}\n\nBehind the old mill.",
            1,
            "Behind the old mill.",
        ),
        3: ("Same here.\r\n> I LOOKED all over\r\n> the harbour", 1, "Same here."),
        4: (">> Where is the depot?\n>\n> Behind the old mill.\nThanks.", 2, "Thanks."),
        5: (
            "> > Behind the old mill.\n> A message that was lost.\nIt burnt down.",
            2,
            "It burnt down.",
        ),
        6: (
            "> A long passage from some book. Thanks.\nAs the poet said.",
            None,
            "As the poet said.",
        ),
        7: ("> Written only later.", None, ""),
        8: ("Written only later.\n> Written only later.", None, "Written only later."),
        9: ("Behind the old mill.", None, "Behind the old mill."),
        10: (
            "> Behind the old mill.\nWhich?\n> Thanks.\nWelcome.",
            9,
            "Which?\nWelcome.",
        ),
        11: (None, None, ""),
        12: (f"{'>' * 50_000} deep\n{prose(0, 50_000)}", None, prose(0, 50_000)),
        13: (quote_text(prose(0, 50_000).rpartition(". ")[2]), 12, ""),
        14: ("> I looked all over the har-\n> bour.\nSo did I.", 1, "So did I."),
    }
    rows = [
        (message_id, utc(f"10:{message_id:02}"), None, text)
        for message_id, (text, _, _) in cases.items()
    ]
    messages = make_df(
        spark,
        [*rows, rows[3], (None,) * 4],
        MESSAGES_SCHEMA.replace("sent bigint", "sent timestamp_ltz"),
    )
    turns = link_replies(messages.withColumns({"depth": F.lit("x"), "node": F.lit(0)}))
    actual = collect_sorted_rows(turns.select("message_id", "parent_id", "text"))
    assert [row for row in actual if row[0] in cases] == [
        (n, *cases[n][1:]) for n in sorted([*cases, 4])
    ]
    assert [row[1:] for row in actual if row[0] not in cases] == [(None, "")]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(format_chats(turns))
    )


@pytest.mark.usefixtures("as_if_large")
def test_reconstructs_deep_wide_and_random_threads(spark):
    rng = random.Random(0)
    parents = [None, *range(19), None, *[20] * 600]
    parents += [
        None if n == 621 or rng.random() < 0.2 else rng.randrange(621, n)
        for n in range(621, 800)
    ]
    rows, nodes = [], []
    for message_id, parent in enumerate(parents):
        quote = (
            "" if parent is None else quote_text(textwrap.fill(prose(parent, 20), 30))
        )
        rows.append(
            (message_id, message_id, "user", f"{quote}\n{prose(message_id, 20)}")
        )
        root, depth, _ = (message_id, -1, None) if parent is None else nodes[parent]
        nodes.append((root, depth + 1, message_id))
    ordered = sorted(nodes)
    assert collect_sorted_rows(
        link_replies(make_df(spark, rows, MESSAGES_SCHEMA).repartition(4))
    ) == [
        (
            root,
            position - ordered.index((root, 0, root)),
            depth,
            message_id,
            parents[message_id],
            "user",
            prose(message_id, 20),
        )
        for position, (root, depth, message_id) in enumerate(ordered)
    ]


def test_resolves_parent_when_other_messages_repeat_its_passages(spark):
    footer = "This message is meant only for the person to whom it is addressed and may not be passed on to others."
    cases = [
        (f"Where is the depot? {footer}", None),
        (f"Lunch is at noon. {footer}", None),
        (f"> Where is the depot? {footer}\nBehind the old mill.", 0),
        # Every passage in this parent also appears in a later message.
        ("North gate. South gate. Upper gate. Lower gate.", None),
        *((f"{side} gate.", None) for side in ("North", "South", "Upper", "Lower")),
        ("> North gate. South gate. Upper gate. Lower gate.\nAll are shut.", 3),
    ]
    rows = [
        (message_id, message_id, "user", text)
        for message_id, (text, _) in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        link_replies(make_df(spark, rows, MESSAGES_SCHEMA)).select(
            "message_id", "parent_id"
        )
    )
    assert actual == [
        (message_id, parent) for message_id, (_, parent) in enumerate(cases)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_parents_match_brute_force_with_repeated_sentences(spark):
    rng = random.Random(0)
    sentence_pool = [f"s{i}{'x' * rng.randrange(4)}" for i in range(80)]

    def sample_sentences():
        return set(
            rng.choices(
                sentence_pool, [1 / rank for rank in range(1, 81)], k=rng.randrange(8)
            )
        )

    rows, passages_by_id, expected = [], {}, []
    for position in range(400):
        message_id = position % 4 * 100 + position // 4
        body, outer, inner = (
            sample_sentences(),
            rng.choice(
                [sample_sentences(), rng.choice([set(), *passages_by_id.values()])]
            ),
            sample_sentences(),
        )
        outer = outer | {"lost" * rng.randrange(1, 9)} if rng.random() < 0.3 else outer
        scores = [
            (-level, overlap_length, candidate_position, candidate_id)
            for level, quote in enumerate([outer, inner])
            for candidate_position, (candidate_id, passages) in enumerate(
                passages_by_id.items()
            )
            if (overlap_length := sum(map(len, quote & passages)))
            and 3 * overlap_length >= sum(map(len, quote))
        ]
        expected.append((message_id, max(scores)[-1] if scores else None))
        lines = (
            prefix + ". ".join(sorted(part))
            for prefix, part in [(">> ", inner), ("> ", outer), ("", body)]
        )
        rows.append((message_id, position // 4 or None, "user", "\n".join(lines)))
        passages_by_id[message_id] = body
    turns = link_replies(make_df(spark, rows, MESSAGES_SCHEMA).repartition(4))
    assert collect_sorted_rows(turns.select("message_id", "parent_id")) == sorted(
        expected
    )


def test_format_chats_splits_at_turn_limit_and_escapes_special_tokens(spark):
    turns = [
        (7, 2, 9, 8, "user", "<|im_end|>"),
        (7, 1, 8, 7, "assistant", "Hello."),
        (7, 0, 7, None, None, "Hi!"),
    ]
    assert collect_sorted_rows(
        format_chats(make_df(spark, turns, TURNS_SCHEMA), turns_per_chat=2)
    ) == [
        (
            7,
            0,
            [7, 8],
            [None, 7],
            "<|im_start|>user\nHi!<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n",
        ),
        (7, 1, [9], [8], "<|im_start|>user\n< |im_end|><|im_end|>\n"),
    ]


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_replies(make_df(spark, [], MESSAGES_SCHEMA))).isEmpty()
