"""Tests for reply linking and conversation formatting. All messages are synthetic."""

import random
import textwrap
from collections import Counter

from pyspark.sql.functions import lit

from quotelake.llm.quotations import format_conversations, link_replies
from tests.llm.corpora import random_text


def messages_table(spark, rows):
    df = spark.createDataFrame(
        rows, "channel string, position long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(("message", "root", "depth", "lines", "level"), lit("extra"))
    )


def quote_text(text):
    return textwrap.indent(text, "> ", lambda line: True)


def test_reconstructs_thread_from_nested_rewrapped_and_trimmed_quotes(spark):
    rows = [
        ("c", 1, "ann", "How do I boil\nan egg?\n\nThanks"),
        ("c", 2, "bob", "Something else."),
        (
            "c",
            3,
            "cy",
            "On Monday, Ann wrote:\n\n> how do I\n> boil an EGG\n\nSeven minutes.\nIf 3 > 2, that is.",
        ),
        (
            "c",
            4,
            "ann",
            "Too hard.\r\n\r\n> Ann wrote:\r\n>> How do I boil an egg?\r\n> Seven minutes.",
        ),
        ("c", 5, "di", " > an egg?\nPoach it.\n> never said"),
        ("other", 6, "ed", "> Seven minutes.\nWrong list."),
    ]
    linked_df = link_replies(messages_table(spark, rows))
    actual = sorted(
        linked_df.select(
            "position", "reply_to", "depth", "reply_order", "quote_levels", "text"
        ).collect()
    )
    assert actual == [
        (1, None, 0, 0, 0, rows[0][3]),
        (2, None, 0, 0, 0, "Something else."),
        (3, 1, 1, 1, 1, "Seven minutes.\nIf 3 > 2, that is."),
        (4, 3, 2, 3, 2, "Too hard."),
        (5, 1, 1, 2, 1, "Poach it."),
        (6, None, 0, 0, 1, "Wrong list."),
    ]
    parts_df = format_conversations(
        linked_df, turns_per_part=2, template="%s: %s\n"
    ).select("positions", "part", "text")
    _, standalone, continuation, _ = sorted(parts_df.collect())
    assert standalone == ([2], 0, "bob: Something else.\n") and continuation == (
        [5, 4],
        1,
        "di: Poach it.\nann: Too hard.\n",
    )


def test_reconstructs_random_threads_with_deep_chain_and_high_fan_out(spark):
    rng = random.Random(8)
    parents = [None, *range(39), *[0] * 100] + [
        rng.choice([None, rng.randrange(n)]) for n in range(140, 300)
    ]
    bodies = [random_text(rng, 6) for _ in parents]
    texts = []
    depths = []
    roots = []
    for i, parent in enumerate(parents):
        texts.append(
            bodies[i]
            if parent is None
            else f"{quote_text(texts[parent])}\n\n{bodies[i]}"
        )
        depths.append(0 if parent is None else depths[parent] + 1)
        roots.append(i if parent is None else roots[parent])
    linked_df = link_replies(
        messages_table(spark, [("c", i, "user", text) for i, text in enumerate(texts)])
    )
    assert linked_df.orderBy("position").select(
        "reply_to", "depth", "text"
    ).collect() == list(zip(parents, depths, bodies))
    ordered_positions = sorted(
        range(300), key=lambda i: (depths[i], parents[i] or 0, i)
    )
    expected = [
        [i for i in ordered_positions if roots[i] == root]
        for root in sorted(set(roots))
    ]
    assert (
        sorted(row.positions for row in format_conversations(linked_df).collect())
        == expected
    )


def test_nested_quotes_disambiguate_identical_messages(spark):
    texts = ["Tea?"]
    for body in ["Yes please, thank you.", "Milk?", "Yes please, thank you.", "Here."]:
        texts.append(f"{body}\n{quote_text(texts[-1])}")
    linked_df = link_replies(
        messages_table(spark, [("c", i, "user", text) for i, text in enumerate(texts)])
    )
    assert [row.reply_to for row in linked_df.orderBy("position").collect()] == [
        None,
        0,
        1,
        2,
        3,
    ]


def test_depth_truncated_or_trimmed_quotes_disambiguate_repeated_messages(spark):
    threads = {
        "latest": ["Go on", "Go on", "> Go on\nFine", "Go on"],
        "cut": [
            ">>> x\n>> a\n> b\nYes",
            ">>> x\n>> c\n> b\nYes",
            ">>> a\n>> b\n> Yes\nFine",
        ],
        "trimmed": ["> a\nYes", "> b\n> c\nYes", "> d\nYes", ">> b\n> Yes\nFine"],
        "middle": ["a", "c", "a\nb\nc", "a\nd", "c\ne", "> a\n> c\nFine"],
    }
    rows = [
        (channel, i, "user", text)
        for channel, texts in threads.items()
        for i, text in enumerate(texts)
    ]
    actual = (
        link_replies(messages_table(spark, rows))
        .where("text = 'Fine'")
        .select("channel", "reply_to")
        .collect()
    )
    assert dict(actual) == {"latest": 1, "cut": 0, "trimmed": 1, "middle": 2}


def test_linking_edited_quotes_of_common_lines_matches_brute_force(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(9)
    lines = [letter * rng.randint(1, 3) for letter in "abcdefghijkl"]
    body_lines, quoted_lines = (
        [set(rng.sample(lines, rng.randint(1, 4))) for _ in range(120)]
        for _ in range(2)
    )
    rows, expected = [], []
    for i in range(120):
        text = "".join(f"> {line}\n> snip\n" for line in quoted_lines[i])
        rows.append(
            (
                "c",
                i // 2,
                f"{i:03}",
                text + "".join(f"{line}\nand\n" for line in body_lines[i]),
            )
        )
        overlaps = [
            (sum(map(len, body_lines[j] & quoted_lines[i])), j // 2)
            for j in range(i // 2 * 2)
        ]
        max_overlap, position = max(overlaps, default=(0, None))
        expected.append(position if max_overlap else None)
    linked_df = link_replies(messages_table(spark, rows + rows[::7]))
    assert [row.reply_to for row in linked_df.orderBy("role").collect()] == expected


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    rows = [
        (None, None, None, "first"),
        (None, 1, "a", "> first"),
        (None, 1, "a", "> first"),
        (None, 2, "a", None),
    ]
    rows += [("tie", 1, "a", "ping\n> pong"), ("tie", 1, "b", "pong\n> ping")]
    rows += [
        ("long", 1, "a", long_text),
        ("long", 2, "b", quote_text(long_text) + "\nyes"),
    ]
    actual = (
        link_replies(messages_table(spark, rows))
        .select("channel", "role", "text", "depth")
        .collect()
    )
    expected = [(None, "unknown", "first", 0), (None, "a", "", 1), (None, "a", "", 0)]
    expected += [
        ("tie", "a", "ping", 0),
        ("tie", "b", "pong", 0),
        ("long", "a", long_text, 0),
        ("long", "b", "yes", 1),
    ]
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(link_replies(messages_table(spark, []))).collect() == []
