"""Reconstruct conversations from messages that quote each other, and format them as chats.

Messages are parsed map-side. Ordering and linking use only hashes and numeric ids, and message text
is shuffled only to join it to its conversation turns.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from candlemill.llm.arrays import slice_texts
from candlemill.llm.corpus import digest, sort_for_monotonic_ids, text_or_empty
from candlemill.llm.quotes import UNQUOTED, parse_message
from candlemill.operators.blocks import Blocks, running_max, with_group_totals
from candlemill.operators.skew import find_hot_groups, lookup_join, salted_join
from candlemill.session import materialize_with_metrics, write_scratch

_PIECE = pa.struct({"quotation": pa.int32(), "text": pa.string()})
_PASSAGE = pa.struct(
    {
        "level": pa.int32(),
        "passage": pa.int64(),
        "quotation": pa.int32(),
        "chars": pa.int32(),
    }
)
_PARSED = pa.struct({"pieces": pa.list_(_PIECE), "passages": pa.list_(_PASSAGE)})
# Sentinels: a level deeper than any real quote, and a hash that no real passage has.
_LAST_RESORT, _ANY_MESSAGE = 2**31 - 1, -1


def link_conversations(
    messages: DataFrame, order_cols: Sequence[str], thread: str | None = None
) -> DataFrame:
    """Group messages (``role``, ``text``) into conversations based on the text they quote.

    ``order_cols`` defines the send order. A message's parent is the earlier message that wrote most
    of its outermost quote, with ties going to the latest. If none of its quotes match, the parent
    may be inferred from the nested quotes in its replies. With a ``thread`` column, links stay
    within a thread, and an unlinked message falls back to the previous message in its thread.

    A quote is stripped only if an earlier message wrote a whole block of it, or a line or sentence
    long enough to be distinctive. Other lines marked as quotes are kept, since they may be the
    author's own.

    Each message without a reply ends a conversation containing all its ancestors; shared turns are
    repeated in each branch. Returns ``conversation_id``, ``turn`` (zero-based), ``origin`` (the
    order columns), ``role`` and the untruncated ``text``. Null text is treated as empty. Rows equal
    in all these columns are deduplicated; null and tied order values are resolved by content. Other
    columns are ignored, and empty input gives empty output.
    """
    parsed = _parsed(messages, order_cols, thread)
    message_ids = _number_messages(parsed)
    sources = write_scratch(
        _find_quote_sources(parsed, message_ids, thread is not None), "quotations"
    )
    paths = _build_ancestor_paths(
        message_ids, write_scratch(_find_parents(sources), "replies")
    )
    turn_positions = with_group_totals(
        paths, ["key"], ["steps"], depth=F.max("steps")
    ).selectExpr(
        "lower(hex(key)) AS conversation_id", "depth - steps AS turn", "message"
    )
    # Salt the joins: a message with many replies is a hot key, repeated in each conversation.
    turns = salted_join(
        write_scratch(turn_positions, "turns"), message_ids.drop("key"), ["message"]
    )
    turns_with_text = salted_join(
        write_scratch(turns, "turns"),
        _strip_matched_quotes(parsed, message_ids, sources),
        ["row"],
    )
    return turns_with_text.select("conversation_id", "turn", "origin", "role", "text")


def format_chats(
    turns: DataFrame, template: str = "<|%s|>\n%s<|end|>\n", turns_per_row: int = 64
) -> DataFrame:
    """Render linked turns as a ``chat`` text, filling the template with each role and text.

    Long conversations are split across rows, numbered by ``part``. ``origins`` lists each row's
    messages in order. A null role is rendered as ``unknown``.
    """
    line = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("line")
    return (
        turns.groupBy("conversation_id", F.expr(f"turn DIV {turns_per_row} AS part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "origin", line))).alias(
                "turns"
            )
        )
        .selectExpr(
            "conversation_id",
            "part",
            "turns.origin AS origins",
            "array_join(turns.line, '') AS chat",
        )
    )


def _parsed(
    messages: DataFrame, order_cols: Sequence[str], thread: str | None
) -> DataFrame:
    """Parse each ``row`` into pieces and passages, with a ``key`` shared only by duplicates."""

    @F.arrow_udf(from_arrow_type(_PARSED))
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts(texts):
                yield pa.array(
                    list(map(parse_message, texts[chunk].to_pylist())), _PARSED
                )

    normalized = messages.select(
        F.struct(*order_cols).alias("origin"),
        (F.col(thread) if thread else F.lit(0)).alias("thread"),
        F.col("role").cast("string"),
        text_or_empty().alias("text"),
    )
    key = digest(F.to_json(F.struct("origin", "thread", "role")), "text")
    keyed = normalized.withColumns({"key": key, "row": F.monotonically_increasing_id()})
    parsed = keyed.withColumn("text", parse("text"))
    return write_scratch(parsed.select("*", "text.*").drop("text"), "messages")


def _number_messages(parsed: DataFrame) -> DataFrame:
    """Keep one ``row`` per ``key`` and assign ``message`` ids that increase in send order."""
    deduplicated = parsed.groupBy("origin", "key").agg(F.min("row").alias("row"))
    ordered = sort_for_monotonic_ids(deduplicated, "origin", "key").drop("origin")
    return write_scratch(
        ordered.withColumn("message", F.monotonically_increasing_id()), "numbers"
    )


def _find_quote_sources(
    parsed: DataFrame, message_ids: DataFrame, use_thread_fallback: bool
) -> DataFrame:
    """Sum the ``chars`` from each earlier ``original`` per ``message``, ``quotation`` and level.

    Occurrences of a passage are scanned in send order instead of being self-joined, so a passage
    shared by many messages does not cause a join explosion.
    """
    passages = F.col("passages")
    if use_thread_fallback:
        sentinel_passages = (
            F.struct(*map(F.lit, (level, _ANY_MESSAGE, UNQUOTED, 0))).cast(
                from_arrow_type(_PASSAGE)
            )
            for level in (0, _LAST_RESORT)
        )
        passages = F.concat(passages, F.array(*sentinel_passages))

    def explode_passages(df: DataFrame, *keep_cols: str) -> DataFrame:
        return df.select(*keep_cols, "thread", F.inline(passages)).selectExpr(
            *keep_cols,
            "xxhash64(thread, passage) AS passage",
            "-level AS height",
            "quotation",
            "chars",
        )

    occurrences = explode_passages(parsed.join(message_ids, "row"), "message")
    hot_passages = find_hot_groups(explode_passages(parsed), ["passage"])
    blocks = Blocks.cut(occurrences, ["passage"], ["message", "height"], hot_passages)
    latest_source = running_max(F.expr("IF(height = 0, message, NULL)"))
    return (
        blocks.accumulate(blocks.assign(occurrences), original=latest_source)
        .where("height < 0 AND original IS NOT NULL")
        .repartition("message")
        .groupBy("message", "quotation", "height", "original")
        .agg(F.sum("chars").alias("chars"))
    )


def _find_parents(sources: DataFrame) -> DataFrame:
    """Return the ``parent`` of each ``message`` that has one. The parent is always earlier."""
    outermost_first = F.sort_array(
        F.collect_list(F.struct("height", "original")), asc=False
    )
    quote_chains = (
        sources.repartition("message")
        .groupBy("message", "height", "original")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message", "height")
        .agg(F.max(F.struct("chars", "original"))["original"].alias("original"))
        .groupBy("message")
        .agg(outermost_first.alias("levels"))
    )
    # A message and the sources of its nested quotes form an ancestor chain.
    candidate_edges = quote_chains.selectExpr(
        f"""inline(transform(levels, (one, i) -> named_struct(
            'message', IF(i = 0, message, get(levels, i - 1).original),
            'parent', one.original,
            'doubt', CASE WHEN i = 0 AND one.height = -{_LAST_RESORT} THEN 2
                          WHEN one.height > -{_LAST_RESORT} THEN least(i, 1) END
        )))"""
    )
    return (
        candidate_edges.where("doubt IS NOT NULL AND parent < message")
        .groupBy("message")
        .agg(F.expr("max(struct(-doubt, parent)).parent AS parent"))
    )


def _build_ancestor_paths(message_ids: DataFrame, parents: DataFrame) -> DataFrame:
    """Pair each leaf's ``key`` with every ``message`` on its path and the distance in ``steps``.

    Uses pointer jumping: each iteration extends the known paths by one jump and doubles its length.
    """
    parent_ids = parents.selectExpr("parent AS message").distinct()
    leaves = message_ids.join(parent_ids, "message", "left_anti").selectExpr(
        "key", "message", "0L steps"
    )
    paths = write_scratch(leaves, "paths")
    jumps = parents.toDF("start", "message")
    jump_length = 1
    while not jumps.isEmpty():
        combined = paths.unionByName(jumps, allowMissingColumns=True)
        advanced = salted_join(
            combined, jumps.toDF("message", "above"), ["message"]
        ).selectExpr(
            "key", "start", "above AS message", f"steps + {jump_length} AS steps"
        )
        advanced = write_scratch(advanced, "paths")
        paths = paths.unionByName(advanced.where("start IS NULL").drop("start"))
        jumps = advanced.where("start IS NOT NULL").select("start", "message")
        jump_length = 2 * jump_length
    return paths


def _strip_matched_quotes(
    parsed: DataFrame, message_ids: DataFrame, sources: DataFrame
) -> DataFrame:
    """Rebuild the ``text`` of each ``row`` without the quotes that matched a source."""
    matched = sources.groupBy("message").agg(F.collect_set("quotation").alias("found"))
    quote_ids = F.array_remove("pieces.quotation", UNQUOTED)
    unmatched, metrics = materialize_with_metrics(
        parsed.select("row", F.array_distinct(quote_ids).alias("marked"))
        .join(message_ids, "row")
        .join(matched, "message", "left")
        .selectExpr("row", "array_except(marked, nvl(found, array())) AS staying")
        .where("size(staying) > 0"),
        quotations="coalesce(sum(size(staying)), 0)",
    )
    keep_piece = f"piece -> piece.quotation = {UNQUOTED} OR array_contains(staying, piece.quotation)"
    return lookup_join(
        parsed, unmatched, ["row"], "left", metrics["quotations"]
    ).selectExpr(
        "row",
        "origin",
        "role",
        f"array_join(filter(pieces, {keep_piece}).text, '\\n') AS text",
    )
