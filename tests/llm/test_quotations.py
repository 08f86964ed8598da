"""Tests for quote-based reply linking and chat formatting. All messages are synthetic."""

import pytest
from pyspark.sql.functions import lit

from plumehouse.llm.quotations import format_chats, link_replies
from tests.llm.corpora import to_multiset, generate_text
from tests.support import collect_sorted_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

THREAD = [
    (1, 0, "user", "Where is the key? I looked under the mat.\nThanks."),
    (
        1,
        1,
        "assistant",
        "On Monday, Kim wrote:\n> where is\n> the KEY?\n\nTry the shed.\nThanks.",
    ),
    (1, 2, "user", "> > Where is the key?\r\n> Try the shed.\r\nIt is locked."),
    (
        1,
        3,
        "assistant",
        "> I looked under the mat.\nWhich mat?\n> Thanks.\n> It is locked.\nThe red one?",
    ),
    (1, 4, "user", "Yes, 3 > 2."),
    (1, 5, "assistant", "> Nobody said this.\n>> It is locked.\nUse the spare."),
    (2, 7, "user", "> Try the shed.\n> Said only later.\nOther thread."),
    (2, 9, "assistant", "Said only later."),
]


def run_link_replies(spark, rows):
    conflicting_cols = {
        name: lit("mine")
        for name in ("message", "place", "parent", "level", "lines", "position")
    }
    return link_replies(
        spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_cols).checkpoint()
    ).checkpoint()


@pytest.fixture(scope="module")
def thread(spark):
    return run_link_replies(spark, THREAD)


def test_links_to_quoted_message_or_falls_back_to_previous(thread):
    assert to_multiset(
        thread.select("turn", "parent_turn", "quoted", "text")
    ) == to_multiset(
        [
            (0, None, [], THREAD[0][3]),
            (1, 0, [(1, 0)], "Try the shed.\nThanks."),
            (2, 1, [(1, 1), (2, 0)], "It is locked."),
            (3, 0, [(1, 0)], "Which mat?\nThe red one?"),
            (4, 3, [], "Yes, 3 > 2."),
            (5, 2, [(2, 2)], "Use the spare."),
            (7, None, [], "Other thread."),
            (9, 7, [], "Said only later."),
        ]
    )


def test_chats_follow_reply_chains_and_split_at_branches(thread):
    chats = format_chats(thread)

    assert collect_sorted_rows(chats, "turns", "answers_turn") == [
        ([0, 1, 2, 5], None),
        ([3, 4], 0),
        ([7, 9], None),
    ]
    *_, (_, text) = collect_sorted_rows(chats, "conv_id", "text")
    assert (
        text == "<|user|>\nOther thread.<|end|>\n<|assistant|>\nSaid only later.<|end|>"
    )


def test_partial_sentence_quote_links_to_source_message(spark):
    cases = [
        (
            "I looked under the mat. Then I went round the house to the old shed, twice.",
            None,
        ),
        ("钥匙在门口的垫子下面", 0),
        ("> under the mat\nWhich one?", 0),
        ("> went ROUND the\n> house to [...] shed\nWhy?", 0),
        ("> old shed\n> > Which one?\nIt fell down.", 0),
        ("> 门口的垫子\nGood.", 1),
        ("> a stranger went round the house and was never seen again\nFrom a book.", 5),
    ]
    rows = [(1, turn, "user", text) for turn, (text, _) in enumerate(cases)] + [
        (2, 7, "user", "> under the mat")
    ]

    messages = run_link_replies(spark, rows)

    assert collect_sorted_rows(messages, "turn", "parent_turn") == [
        *enumerate(parent for _, parent in cases),
        (7, None),
    ]


def test_long_dialogue_is_ordered_across_partitions_and_split_into_parts(
    spark, spread_out
):
    turns = list(range(0, 1200, 3))

    chats = format_chats(
        run_link_replies(spark, [(1, turn, "user", "Same again.") for turn in turns]),
        150,
    )

    assert collect_sorted_rows(chats, "part", "turns") == [
        (part, turns[150 * part :][:150]) for part in range(3)
    ]


def test_separates_interleaved_dialogues_within_thread(spark):
    texts = [f"> Remark {max(turn - 3, 0)}.\nRemark {turn}." for turn in range(40)]

    chats = format_chats(
        run_link_replies(
            spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
        )
    )

    assert collect_sorted_rows(chats, "turns") == [
        ([0, *range(1, 40, 3)],),
        ([*range(2, 40, 3)],),
        ([*range(3, 40, 3)],),
    ]


def test_edge_case_rows(spark):
    long_text = generate_text(30_000, "long")
    rows = [
        (None, None, None, None),
        (None, 1, "user", long_text),
        (None, 1, "user", long_text),
        (None, 2, "user", ""),
        (None, 3, "user", f"{'>' * 2000} {long_text}"),
        (1, 5, "user", "A tie."),
        (1, 5, "assistant", "A tie."),
    ]

    messages = run_link_replies(spark, rows)

    null_id_rows = collect_sorted_rows(
        messages.filter("conv_id IS NULL"), "turn", "parent_turn", "position", "text"
    )
    assert null_id_rows == [
        (1, None, 1, long_text),
        (2, 1, 2, ""),
        (3, 1, 0, ""),
        (None, None, 0, ""),
    ]
    assert collect_sorted_rows(messages.filter("conv_id = 1"), "position") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(format_chats(messages), "dialogue", "text")[0][
        1
    ].startswith("<|unknown|>\n<|end|>\n<|user|>\n")


def test_attribution_line_is_removed_only_when_followed_by_quote(spark):
    gap = "\n" * 200_000
    texts = [
        "Stop! Who goes?",
        f"Kim wrote:{gap}> stop\nKim wrote:\nNo quote.",
        f"Note:\n> Jo wrote:\n>> who goes{gap}Me.",
    ]

    messages = run_link_replies(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )

    expected = [
        (0, None, texts[0]),
        (1, 0, "Kim wrote:\nNo quote."),
        (2, 0, "Note:\nMe."),
    ]
    assert collect_sorted_rows(messages, "turn", "parent_turn", "text") == expected


def test_empty_table(spark):
    assert format_chats(run_link_replies(spark, [])).collect() == []
