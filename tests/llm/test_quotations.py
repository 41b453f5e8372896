"""Tests for quotation-based conversation threading. All messages are synthetic."""

import random

from opsloom.llm.quotations import link_conversations
from opsloom.llm.threads import compute_reading_order
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_df, rows


def link_messages(spark, records):
    messages_df = create_df(
        spark, "conv_id long, turn long, role string, text string", records
    )
    return link_conversations(with_conflicting_columns(messages_df))


def test_links_replies_to_quoted_message(spark):
    texts = [
        "Which disk is full? And who is on call this week?",
        "On Monday, Kim wrote:\n> which DISK\n> is full?\n\nThe log disk.",
        "> And who is on call this week?\nNobody yet.",
        "Sam wrote:\r\n\r\n> Kim wrote:\r\n> > Which disk is full? And who is on call this week?\r\n"
        "> The log disk.\r\nCleared.",
        "Thanks.\n```\n>>> Nobody yet.\n```",
        "First.\n\n> Never said by anyone.\n>> Nobody yet.\n\nI am.",
    ]
    other_conversation = [
        (2, 0, "user", "Hello."),
        (2, 1, "user", "> Later.\n> The log disk."),
        (2, 2, "user", "Later."),
    ]
    result_df = link_messages(
        spark,
        [(1, turn, "user", text) for turn, text in enumerate(texts)]
        + other_conversation,
    )
    assert rows(
        result_df,
        "conv_id",
        "position",
        "turn",
        "parent_turn",
        "depth",
        "linked_by",
        "text",
    ) == [
        (1, 0, 0, None, 0, None, texts[0]),
        (1, 1, 1, 0, 1, "quotation", "The log disk."),
        (1, 2, 3, 1, 2, "quotation", "Cleared."),
        (1, 3, 4, 3, 3, "sequence", texts[4]),
        (1, 4, 2, 0, 1, "quotation", "Nobody yet."),
        (1, 5, 5, 2, 2, "quotation", "First.\n\nI am."),
        (2, 0, 0, None, 0, None, "Hello."),
        (2, 1, 1, 0, 1, "sequence", ""),
        (2, 2, 2, 1, 2, "sequence", "Later."),
    ]


def test_shared_footer_does_not_link_reply_to_wrong_parent(spark):
    footer = "This message is confidential and meant only for its addressee."
    texts = [
        f"{body} {footer}"
        for body in ("Is the disk full?", "Yes, clearing it.", "Any news?")
    ]
    texts += [f"> {texts[1]}\nThanks.", f"> {texts[0]}\nIt was.", f"> {footer}\nNoted."]
    result_df = link_messages(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )
    assert rows(result_df, "turn", "parent_turn", "depth", "position") == [
        (0, None, 0, 0),
        (1, 0, 1, 1),
        (2, 1, 2, 2),
        (3, 1, 2, 4),
        (4, 0, 1, 5),
        (5, 2, 3, 3),
    ]


def test_quoted_repl_prompt_links_to_source_code_block(spark):
    texts = [
        "Try this.\n```\n>>> free_space()\n```",
        "Any news?",
        "> >>> free_space()\nIt fails.",
    ]
    result_df = link_messages(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )
    assert rows(result_df, "turn", "parent_turn") == [(0, None), (1, 0), (2, 0)]


def test_parent_links_match_brute_force(spark, tiny_slices):
    rng = random.Random(1)
    sentence_pool = [letter * rng.randint(1, 3) for letter in "abcdefghijkl"]
    records, expected = [], []
    for conv_id, n_turns in enumerate([150, *[12] * 10]):
        previous_turns = []
        for turn in range(n_turns):
            sentences_by_level = [
                rng.choices(sentence_pool, range(1, 13), k=rng.randint(0, 6))
                for _ in range(3)
            ]
            lines = [
                f"{'>' * level}{sentence}."
                for level, block in enumerate(sentences_by_level)
                for sentence in block
            ]
            scores = [
                (-level, sum(map(len, overlap)), source_turn)
                for level in (1, 2)
                for source_turn, unquoted_sentences in enumerate(previous_turns)
                if (overlap := unquoted_sentences & set(sentences_by_level[level]))
            ]
            records.append((conv_id, turn, "user", "\n".join(lines)))
            expected.append(
                (
                    conv_id,
                    turn,
                    max(scores)[2] if scores else turn - 1 if turn else None,
                )
            )
            previous_turns.append(set(sentences_by_level[0]))
    assert (
        rows(link_messages(spark, records), "conv_id", "turn", "parent_turn")
        == expected
    )


def test_handles_nulls_duplicates_ties_and_long_texts(spark):
    long_text = "\n".join(generate_text(5, line) for line in range(10_000))
    records = [
        (None, None, None, None),
        (None, 3, "user", ""),
        *[(1, 0, "user", "Hi.")] * 2,
        (1, 0, "bot", "Hi."),
    ]
    actual = rows(
        link_messages(
            spark,
            [
                *records,
                (2, 0, "user", long_text),
                (2, 1, "user", ">" * 20_000 + long_text),
            ],
        )
    )
    assert actual[:2] == [
        (None, 0, 3, "user", None, 0, None, "", "<|user|>\n<|end|>\n"),
        (None, 1, None, None, 3, 1, "sequence", "", "<|unknown|>\n<|end|>\n"),
    ]
    assert [row[:3] for row in actual[2:4]] == [(1, 0, 0), (1, 1, 0)]
    assert [row[7] for row in actual[4:]] == [long_text, long_text.partition("\n")[2]]


def test_handles_empty_input(spark):
    assert rows(link_messages(spark, [])) == []


def test_reading_order_matches_depth_first_traversal(spark, tiny_slices):
    rng = random.Random(1)
    parents_by_thread = {
        1: {n: rng.randint(1, n - 1) for n in range(2, 60)},
        2: {n: max(1, n - rng.choice([1, 1, 2])) for n in range(2, 33)},
        3: dict.fromkeys(range(2, 40), 1),
        4: {2: 1, 3: 2},
        5: {},
    }

    def traverse(thread, node, depth):
        yield node, depth
        for child in (
            child
            for child, parent in parents_by_thread[thread].items()
            if parent == node
        ):
            yield from traverse(thread, child, depth + 1)

    records = [
        (thread, *edge)
        for thread, parents in parents_by_thread.items()
        for edge in [(1, None), *parents.items()]
    ]
    assert rows(
        compute_reading_order(
            create_df(spark, "thread long, number long, parent long", records)
        )
    ) == sorted(
        (thread, node, position, depth)
        for thread in parents_by_thread
        for position, (node, depth) in enumerate(traverse(thread, 1, 0))
    )
