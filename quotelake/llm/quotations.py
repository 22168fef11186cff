"""Reconstruct conversations from email or forum messages that quote each other, and strip the quotes.

The input has the columns ``channel`` (a mailing list or board; quotes are only matched within a channel),
``position`` (the integer send order), ``role`` and ``text``. A line's quote level is its number of leading ``>``.
Quotes are matched by the hash of their lowercased words, and every earlier message in the channel is a
candidate. A message's parent is the latest message that it quotes in full, including nested quotes down to
the depth it retains. Otherwise, the parent is the message that contributed the most to its shallowest matched
quote, with ties broken by overlap with its deeper quotes and then by recency. A message without a matched
quote starts a new conversation.

A null channel is treated as a separate channel and a null position sorts first. Null text is treated as empty
and a null role as "unknown". Duplicate rows count as one message. Messages at the same position never reply
to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    trim,
    when,
)

from quotelake.functions.columns import (
    prevent_filter_pushdown,
    floor_div,
    let,
    named_struct,
)
from quotelake.llm.ordering import with_preceding_max, with_preceding_sum
from quotelake.llm.text import digest, indices, null_to_empty
from quotelake.llm.workspace import Store, workspace
from quotelake.runtime import materialize

TURN_TEMPLATE = "<|%s|>\n%s\n<|end|>\n"

_QUOTE_MARKS = r"^[ \t]*>[ \t>]*"
_ATTRIBUTION = r"(?i)\b(?:wrote|writes|schrieb|a écrit|escribió)\s*:\s*$"

# Exceeds the combined weight of a message's deeper quotes, so those only act as tiebreakers.
_SHALLOWEST_WEIGHT = 1 << 32


def link_replies(messages: DataFrame) -> DataFrame:
    """Return one row per message, linked to its parent and its conversation.

    The columns are channel, position, role, ``text`` (without quotes or their attribution lines),
    ``quote_levels`` (the maximum quote level), ``reply_to`` (the parent's position), ``conversation`` (a key),
    ``depth`` (the distance from the root message) and ``reply_order``. The last is a zero-based index ordered
    by depth, parent position and message position, so a reply always comes after its parent.
    """
    with workspace(messages.sparkSession, "quotations") as store:
        parsed = store(_parse_messages(messages))
        replies = _deduplicate_by_key(parsed.select("message", "position")).join(
            _find_parents(parsed, store), "message", "left"
        )
        order_cols = ["depth", "reply_to", "position", "message"]
        ordered = with_preceding_sum(
            _with_root_and_depth(replies, store),
            "root",
            order_cols,
            lit(1),
            "reply_order",
            store,
        )
        linked = _deduplicate_by_key(
            parsed.drop("passages", "wholes", "whole_quote")
        ).join(ordered.drop("position"), "message")
        output_cols = "channel position role text quote_levels reply_to conversation depth reply_order".split()
        return materialize(
            linked.withColumn("conversation", F.hex("root")).select(*output_cols)
        )


def format_conversations(
    linked: DataFrame, turns_per_part: int = 256, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Render linked messages in reply order as (channel, conversation, part, positions, text).

    ``template`` is formatted with a role and a text. Long conversations are split into parts numbered from 0.
    """
    turn = named_struct(
        order="reply_order",
        position="position",
        text=format_string(template, "role", "text"),
    )
    parts = linked.groupBy(
        "channel",
        "conversation",
        floor_div("reply_order", turns_per_part).alias("part"),
    )
    turns = parts.agg(sort_array(collect_list(turn)).alias("turns"))
    rendered_cols = {
        "positions": col("turns.position"),
        "text": array_join("turns.text", ""),
    }
    return turns.withColumns(rendered_cols).drop("turns")


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return each row with its message key, unquoted text and passage hashes for all quote levels."""
    role = coalesce("role", lit("unknown")).alias("role")
    df = messages.select(
        "channel", col("position").cast("long"), role, null_to_empty().alias("text")
    )
    df = df.withColumn("lines", prevent_filter_pushdown(_parse_lines(col("text"))))
    unquoted_lines = F.filter("lines", lambda line: line["level"] == 0)["body"]
    return df.select(
        digest(to_json(struct("channel", "position", "role", "text"))).alias("message"),
        "channel",
        "position",
        "role",
        btrim(array_join(unquoted_lines, "\n"), lit(" \t\n")).alias("text"),
        array_max("lines.level").alias("quote_levels"),
        inline(array(_hash_passages(col("lines"), to_json(struct("channel"))))),
    )


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Deduplicate by message key. Call this right before joining on that key so both share one shuffle."""
    return df.dropDuplicates(["message"])


def _parse_lines(text: Column) -> Column:
    """Parse each line into (level, body), dropping attribution lines that introduce a deeper quote."""

    def parse_line(line: Column) -> Column:
        quote_prefix = regexp_extract(line, _QUOTE_MARKS, 0)
        return named_struct(
            level=regexp_count(quote_prefix, lit(">")),
            body=regexp_replace(line, _QUOTE_MARKS, ""),
        )

    def drop_attributions(lines: Column) -> Column:
        def is_content(line: Column, index: Column) -> Column:
            next_line = get(lines, index + 1)
            level_after_blank = when(
                trim(next_line["body"]) == "", get(lines, index + 2)["level"]
            )
            next_level = greatest(next_line["level"], level_after_blank, lit(0))
            return (next_level <= line["level"]) | ~line["body"].rlike(_ATTRIBUTION)

        return F.filter(lines, is_content)

    return let(transform(split(text, r"\r?\n"), parse_line), drop_attributions)


def _hash_passages(lines: Column, scope: Column) -> Column:
    """Compute the hashes used to match a message: (passages, wholes, whole_quote).

    ``passages`` holds the distinct (level, hash, size) of every line, paragraph and quote level. A paragraph
    is a run of lines that contain words and share a level. Paragraphs match rewrapped quotes, while single
    lines match trimmed quotes. ``wholes`` holds a cumulative hash of the message down to each of its levels.
    A reply's ``whole_quote`` equals one of these regardless of how many levels it retains, which distinguishes
    messages that have the same text but reply to different parents.
    """

    def normalize(line: Column) -> Column:
        words = trim(regexp_replace(lower(line["body"]), r"[^\p{L}\p{N}]+", " "))
        return named_struct(
            level=when(line["body"].rlike(r"[\p{L}\p{N}]"), line["level"]), words=words
        )

    def compute_hashes(normalized: Column) -> Column:
        def is_paragraph_start(index: Column) -> Column:
            return ~normalized[index]["level"].eqNullSafe(
                get(normalized, index - 1)["level"]
            )

        def build_paragraphs(starts: Column) -> Column:
            def build_paragraph(start: Column, index: Column) -> Column:
                paragraph_lines = F.slice(
                    normalized,
                    start + 1,
                    coalesce(get(starts, index + 1), F.size(normalized)) - start,
                )
                return named_struct(
                    level=normalized[start]["level"],
                    words=array_join(paragraph_lines["words"], " "),
                )

            return transform(starts, build_paragraph)

        def concat_level(level: Column) -> Column:
            level_lines = F.filter(normalized, lambda line: line["level"] == level)
            return named_struct(
                level=level, words=array_join(level_lines["words"], " ")
            )

        def build_result(level_hashes: Column) -> Column:
            hashes = hash_each(
                concat(
                    normalized,
                    let(
                        F.filter(indices(F.size(normalized)), is_paragraph_start),
                        build_paragraphs,
                    ),
                )
            )
            quoted_levels = F.filter(level_hashes, lambda entry: entry["level"] > 0)
            return named_struct(
                passages=let(
                    sort_array(concat(hashes, level_hashes)), deduplicate_sorted
                ),
                wholes=transform(
                    level_hashes,
                    lambda _, index: combine_hashes(
                        F.slice(level_hashes, 1, index + 1), 0
                    ),
                ),
                whole_quote=when(
                    F.size(quoted_levels) > 0, combine_hashes(quoted_levels, 1)
                ),
            )

        levels = sort_array(array_distinct(F.filter(normalized["level"], isnotnull)))
        return let(hash_each(transform(levels, concat_level)), build_result)

    def hash_each(passages: Column) -> Column:
        def hash_passage(passage: Column) -> Column:
            words = passage["words"]
            return named_struct(
                level=passage["level"],
                hash=digest(concat(scope, words)),
                size=length(words),
            )

        return transform(
            F.filter(passages, lambda passage: isnotnull(passage["level"])),
            hash_passage,
        )

    def combine_hashes(level_hashes: Column, base_level: int) -> Column:
        labeled = transform(
            level_hashes,
            lambda entry: concat_ws(
                ":", entry["level"] - base_level, F.hex(entry["hash"])
            ),
        )
        return digest(array_join(labeled, " "))

    def deduplicate_sorted(passages: Column) -> Column:
        return F.filter(
            passages,
            lambda passage, index: ~passage.eqNullSafe(get(passages, index - 1)),
        )

    return let(transform(lines, normalize), compute_hashes)


def _find_parents(parsed: DataFrame, store: Store) -> DataFrame:
    """Return (message, parent, reply_to), matching on the full quote and falling back to its passages."""
    parsed = parsed.withColumn("source", struct("position", "message"))
    quoting_messages = parsed.where(isnotnull("whole_quote"))
    quotes = quoting_messages.select(
        "message", "position", col("whole_quote").alias("key")
    )
    sources = parsed.select("source", explode("wholes").alias("key"))
    links = _with_latest_source(quotes, sources, store).select("message", "source")
    unmatched_keys = store(
        quoting_messages.select("message").join(links, "message", "left_anti")
    )
    if not unmatched_keys.isEmpty():
        unmatched = quoting_messages.join(unmatched_keys, "message", "left_semi")
        links = links.unionByName(
            _find_most_quoted_source(
                *_find_shared_passages(unmatched, parsed, store), store
            )
        )
    parent = col("source.message").alias("parent")
    reply_to = col("source.position").alias("reply_to")
    return _deduplicate_by_key(links).select("message", parent, reply_to)


def _is_earlier(source_col: str = "source") -> Column:
    return struct(f"{source_col}.position") < struct("position")


def _with_latest_source(
    quotes: DataFrame, sources: DataFrame, store: Store
) -> DataFrame:
    """Return quotes whose ``key`` occurs in an earlier message, with the latest such ``source`` and ``n_holders``.

    This is an as-of join, so frequent keys cause no fan-out. Only keys that occur again after being
    quoted need sorting.
    """
    latest_sources = sources.groupBy("key").agg(
        F.max("source").alias("source"), count("*").alias("n_holders")
    )
    matched = store(quotes.join(latest_sources, "key"))
    unresolved = matched.where(~_is_earlier()).drop("source")
    if unresolved.isEmpty():
        return matched
    candidates = sources.join(unresolved.select("key").distinct(), "key", "left_semi")
    candidates = candidates.select(
        "key", "source.position", col("source").alias("holder")
    )
    # Quote rows have a null holder, so they sort before source rows at the same position.
    events = unresolved.unionByName(candidates, allowMissingColumns=True)
    events = with_preceding_max(
        events, "key", ["position", "holder", "message"], "holder", "source", store
    )
    resolved = store(
        events.where(isnull("holder") & isnotnull("source")).drop("holder")
    )
    return matched.where(_is_earlier()).unionByName(resolved)


def _find_shared_passages(
    quoting_messages: DataFrame, parsed: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return quoted passages (message, position, key, weight) and their candidate sources (key, source).

    Only quotes at or deeper than a message's shallowest matched level are included. The join key combines
    a passage's hash with its quote level in the parent message.
    """
    quotes = quoting_messages.select("message", "position", inline("passages")).where(
        col("level") > 0
    )
    quotes = store(quotes.distinct())
    sources = parsed.select("source", inline("passages")).drop("size")
    sources = store(
        sources.join(quotes.select("hash").distinct(), "hash", "left_semi").distinct()
    )
    earliest = (
        sources.where(col("level") == 0)
        .groupBy("hash")
        .agg(F.min("source").alias("first"))
    )
    min_levels = (
        quotes.join(earliest, "hash")
        .where(_is_earlier("first"))
        .groupBy("message")
        .agg(F.min("level").alias("top"))
    )
    relative_level = col("level") - col("top")
    size = col("size").cast("long")
    weight = when(relative_level == 0, size * _SHALLOWEST_WEIGHT).otherwise(size)
    quotes = quotes.join(min_levels, "message").where(relative_level >= 0)
    return (
        quotes.select(
            "message",
            "position",
            named_struct(hash="hash", level=relative_level).alias("key"),
            weight.alias("weight"),
        ),
        sources.select(struct("hash", "level").alias("key"), "source"),
    )


def _find_most_quoted_source(
    quotes: DataFrame, sources: DataFrame, store: Store
) -> DataFrame:
    """Return (message, source) for the earlier message with the highest total weight, breaking ties by recency.

    Scoring the latest source of each passage gives an initial best candidate, ``leader``. The join then skips
    as many of a message's most frequent passages as cannot outscore the leader together. This pruning is safe
    because any better source must also contain one of the rarer passages.
    """
    score = named_struct(
        weight=F.sum("weight").over(Window.partitionBy("message", "source")),
        source="source",
    )
    frequency_window = Window.partitionBy("message").orderBy(desc("n_holders"), "key")
    upper_bound = named_struct(
        weight=F.sum("weight").over(frequency_window),
        source=F.min("source").over(frequency_window),
    )
    quotes = _with_latest_source(quotes, sources, store).withColumn("amount", score)
    quotes = quotes.withColumn(
        "leader", F.max("amount").over(Window.partitionBy("message"))
    )
    quotes = quotes.withColumn("is_rare", upper_bound > col("leader"))
    quotes = store(
        quotes.select("message", "position", "key", "weight", "leader", "is_rare")
    )
    rare_matches = quotes.where("is_rare").join(sources, "key").where(_is_earlier())
    rare_matches = store(rare_matches.select("message", "source", "weight"))
    candidates = (
        rare_matches.drop("weight")
        .unionByName(quotes.select("message", "leader.source"))
        .distinct()
    )
    common_matches = (
        quotes.where("NOT is_rare")
        .join(candidates, "message")
        .join(sources, ["key", "source"], "left_semi")
    )
    matches = rare_matches.unionByName(common_matches.select(*rare_matches.columns))
    scores = matches.groupBy("message", "source").agg(F.sum("weight").alias("weight"))
    return scores.groupBy("message").agg(
        F.max(struct("weight", "source"))["source"].alias("source")
    )


def _with_root_and_depth(replies: DataFrame, store: Store) -> DataFrame:
    """Add each message's ``root`` and ``depth`` by pointer jumping, doubling the distance on each iteration.

    Each iteration writes only the unresolved messages, so one deep thread does not cause a full rewrite.
    """
    is_reply = isnotnull("parent")
    initial_cols = {
        "root": coalesce("parent", "message"),
        "depth": is_reply.cast("long"),
        "is_open": is_reply,
    }
    nodes = updated = store(replies.withColumns(initial_cols).drop("parent"))
    jump_cols = {
        "root": col("up.root"),
        "depth": col("depth") + col("up.depth"),
        "is_open": col("up.is_open"),
    }
    while not updated.where("is_open").isEmpty():
        ancestors = nodes.select(
            col("message").alias("root"), struct(*jump_cols).alias("up")
        )
        updated = store(
            updated.where("is_open")
            .join(ancestors, "root")
            .withColumns(jump_cols)
            .drop("up")
            .hint("rebalance")
        )
        nodes = nodes.where("NOT is_open").unionByName(updated)
    return nodes.drop("is_open")
