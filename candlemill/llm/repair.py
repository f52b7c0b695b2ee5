"""Repair conversation structure with minimum-cost edits.

Rows are shuffled once by conversation and sorted by turn. A streaming pass keeps the search state
across Arrow batches and repairs each conversation as it ends. Oversized conversations are never
fully loaded into memory: they are spilled in parts to the shared scratch folder along with their
backpointers (two bytes per row per possible entry state). The boundary states are then resolved
from the part summaries, and all parts are backtracked in parallel. This also allows a skewed
conversation to be split into blocks of turns that are processed by different tasks.
"""

import hashlib
import json
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import any_of
from candlemill.llm import edit_search
from candlemill.llm.corpus import digest, text_or_empty
from candlemill.llm.edit_search import (
    ROW_TRANSITIONS,
    START,
    STATES,
    Trellis,
    apply_edits,
    is_illegal_transition,
)
from candlemill.operators.blocks import BLOCK, Blocks
from candlemill.operators.skew import lookup_join
from candlemill.schemas import to_ddl
from candlemill.session import materialize, write_scratch

COUNT_COLUMNS = ["blank", "duplicate", "truncated", "illegal", "cost"]

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = ".!?"
# Memory overhead per row on top of its text, in characters.
_ROW_OVERHEAD = 128
_UNSPLIT = -1

_REPAIRED_FIELDS = {
    "conversation": "string",
    "part": "int",
    **dict.fromkeys(["roles", "texts"], "array<string>"),
    "audit": "string",
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
}
_STREAMED_FIELDS = {
    **_REPAIRED_FIELDS,
    "block": "int",
    **dict.fromkeys(["kinds", "outer_kinds", "pointers"], "binary"),
    "ways": "string",
}
_RESOLVED_SCHEMA = (
    "spill bigint, part int, entry int, end int, closes boolean, seam int"
)


def repair_conversations(turns: DataFrame, part_chars: int = 1 << 20) -> DataFrame:
    """Repair conversations given as (``conv_id``, ``turn``, ``role``, ``text``) rows.

    Each row is counted under its first matching defect: ``blank``, ``duplicate`` (same role and
    text as an earlier row) or ``truncated`` (no sentence-ending punctuation). Invalid role
    transitions between adjacent rows are ``illegal``; roles are identified by their first letter.
    Deleting a row costs 3, and blank and duplicate rows must be deleted. Changing a role or
    inserting an empty turn costs 2, and keeping a truncated row costs 1.

    Returns ``conv_id``, the repaired ``turns`` (``role``, ``text``), an ``audit`` trail of edits,
    the four defect counts and the ``cost``. Conversations longer than ``part_chars`` characters
    are flagged ``is_spilled`` and may span multiple rows, numbered by ``part``. Spilling does not
    affect the edits.

    Null turns sort first, and ties are broken by role and text. Repeated rows count as duplicates.
    A null role or text is treated as empty, and text is never truncated. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored; empty input gives empty output.
    """

    def repair_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = None
        for batch in batches:
            closed_parts = []
            for conversation, block, *row in zip(
                *(batch[name].tolist() for name in batch)
            ):
                is_same_key = part is not None and part.key == (conversation, block)
                if not is_same_key or part.chars > part_chars:
                    closed_parts += [part.close(is_same_key)] if part else []
                    part = _ConversationPart(
                        conversation, block, part.number + 1 if is_same_key else 0
                    )
                part.add(*row)
            if closed_parts:
                yield pd.DataFrame(closed_parts)
        if part:
            yield pd.DataFrame([part.close(goes_on=False)])

    streamed = _classify_turns(turns).mapInPandas(
        repair_partition, to_ddl(_STREAMED_FIELDS)
    )
    parts = write_scratch(
        streamed.withColumn("spill", F.monotonically_increasing_id()), "repairs"
    )

    def select_output(repaired: DataFrame, is_spilled: bool) -> DataFrame:
        return repaired.select(
            F.col("conversation")
            .cast(turns.select("conv_id").schema[0].dataType)
            .alias("conv_id"),
            "part",
            F.lit(is_spilled).alias("is_spilled"),
            F.arrays_zip(
                F.col("roles").alias("role"), F.col("texts").alias("text")
            ).alias("turns"),
            "audit",
            *COUNT_COLUMNS,
        )

    unspilled = select_output(parts.where("ways IS NULL"), False)
    spilled = parts.where("ways IS NOT NULL")
    return (
        unspilled
        if spilled.isEmpty()
        else unspilled.union(select_output(_repair_spilled_parts(spilled), True))
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return one row per repaired conversation with its counts, ``audit`` and ``repaired_sha256``.

    The hash covers the ``role:text`` lines. Spilled parts are hashed incrementally, in order.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    serialized = repaired.withColumn("lines", F.array_join(lines, "\n"))
    unspilled = serialized.where("NOT is_spilled").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("lines", 256).alias("repaired_sha256"),
    )
    conv_id_str = F.col("conv_id").cast("string")
    merged = (
        serialized.where("is_spilled")
        .select(conv_id_str, "part", *COUNT_COLUMNS, "audit", "lines")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInPandas(_merge_parts, unspilled.withColumn("conv_id", conv_id_str).schema)
    )
    conv_id_type = unspilled.schema["conv_id"].dataType
    return unspilled.union(
        merged.withColumn("conv_id", F.col("conv_id").cast(conv_id_type))
    )


def count_turn_gaps(turns: DataFrame) -> DataFrame:
    """Count the missing turn numbers (``gaps``) between the first and last turn of each ``conv_id``.

    Null turns are ignored. The count is null if it overflows a long.
    """
    gaps_sql = "coalesce(max(turn) - CAST(min(turn) AS decimal(20)) + 1 - count(DISTINCT turn), 0)"
    return turns.groupBy("conv_id").agg(F.expr(gaps_sql).try_cast("long").alias("gaps"))


def _classify_turns(turns: DataFrame) -> DataFrame:
    """Return each row's conversation, block, kind, role and text, sorted for the streaming pass."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    df = turns.select("conv_id", "turn", role, text_or_empty().alias("text"))
    blocks = Blocks.plan(df, ["conv_id"], ["turn"])
    if blocks.is_split:
        df = _with_first_blocks(blocks.assign(df), blocks)
    else:
        df = df.withColumns(
            dict.fromkeys([BLOCK, "first_block"], F.lit(None).cast("int"))
        )
    dedup_window = Window.partitionBy(*blocks.block_keys, "role", "text").orderBy(
        "turn"
    )
    is_duplicate = (F.row_number().over(dedup_window) > 1) | (
        F.col(BLOCK) > F.col("first_block")
    )
    trimmed = F.rtrim("text", F.lit(_WHITE_SPACE))
    defect = (
        F.when(trimmed == "", edit_search.BLANK)
        .when(is_duplicate, edit_search.DUPLICATE)
        .when(any_of(map(trimmed.endswith, _SENTENCE_ENDS)), edit_search.SOUND)
        .otherwise(edit_search.TRUNCATED)
    )
    role_code = F.array_position(F.lit(["s", "u", "a"]), F.substring("role", 1, 1))
    return (
        df.repartition(*blocks.block_keys)
        .withColumn("kind", 4 * defect + role_code)
        .sortWithinPartitions(*blocks.block_keys, "turn", "role", "text")
        # Cast ids to string to avoid losing precision in a pandas column that contains nulls.
        .selectExpr(
            "string(conv_id)",
            f"nvl({BLOCK}, {_UNSPLIT}) AS block",
            "kind",
            "role",
            "text",
        )
    )


def _with_first_blocks(df: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``first_block`` for each (role, text) that occurs in multiple blocks of a conversation."""
    hashed = df.withColumn(
        "content", digest(F.isnull("conv_id"), "conv_id", "role", "text")
    )
    first_blocks = (
        blocks.split_rows(hashed)
        .groupBy("content")
        .agg(F.min(BLOCK).alias("first_block"), F.max(BLOCK).alias("last_block"))
        .where("first_block < last_block")
    )
    return lookup_join(hashed, materialize(first_blocks), ["content"], "left")


class _ConversationPart:
    """Buffered rows and edit search state for one part of a conversation."""

    def __init__(self, conversation: str | None, block: int, number: int):
        self.key = (conversation, block)
        self.number = number
        self.chars = 0
        self._opens = block == _UNSPLIT and number == 0
        self._rows = []
        self._trellises = [
            Trellis(state) for state in ([START] if self._opens else STATES)
        ]

    def add(self, kind: int, role: str, text: str) -> None:
        self._rows.append((kind, role, text))
        self.chars += len(text) + _ROW_OVERHEAD
        for trellis in self._trellises:
            trellis.step(ROW_TRANSITIONS[kind])

    def close(self, goes_on: bool) -> dict:
        """Return the repaired conversation if fully buffered, else the rows and backpointers."""
        kinds, roles, texts = zip(*self._rows)
        defects = [kind // 4 for kind in kinds]
        record = dict.fromkeys(_STREAMED_FIELDS) | {
            "conversation": self.key[0],
            "block": self.key[1],
            "part": self.number,
            "blank": defects.count(edit_search.BLANK),
            "duplicate": defects.count(edit_search.DUPLICATE),
            "truncated": defects.count(edit_search.TRUNCATED),
            "illegal": sum(is_illegal_transition(*pair) for pair in pairwise(kinds)),
        }
        if self._opens and not goes_on:
            (trellis,) = self._trellises
            return record | apply_edits(
                self._rows, trellis.pointers, trellis.best_end(), closes=True
            )
        return record | {
            "roles": list(roles),
            "texts": list(texts),
            "cost": 0,
            "kinds": bytes(kinds),
            "outer_kinds": bytes([kinds[0], kinds[-1]]),
            "pointers": b"".join(t.pointers for t in self._trellises),
            "ways": json.dumps([t.ends for t in self._trellises]),
        }


def _repair_spilled_parts(spilled: DataFrame) -> DataFrame:
    """Repair spilled parts. Only their small summary rows are gathered in a single task."""
    boundary_states = (
        spilled.select("conversation", "block", "part", "spill", "outer_kinds", "ways")
        .groupBy("conversation")
        .applyInPandas(_resolve_boundary_states, _RESOLVED_SCHEMA)
    )
    joined = lookup_join(spilled.drop("part"), materialize(boundary_states), ["spill"])
    return joined.mapInPandas(_repair_parts, to_ddl(_REPAIRED_FIELDS))


def _resolve_boundary_states(parts: pd.DataFrame) -> pd.DataFrame:
    """Find each part's entry and end states by running the edit search with one step per part."""
    parts, trellis = parts.sort_values(["block", "part"]), Trellis()
    for transitions_json in parts["ways"]:
        trellis.step(json.loads(transitions_json))
    end_state = trellis.best_end()
    entry_states = [
        state for state, _ in edit_search.backtrack(trellis.pointers, end_state)
    ]
    illegal_boundaries = (
        is_illegal_transition(prev[-1], curr[0])
        for prev, curr in pairwise(parts["outer_kinds"])
    )
    part_numbers = np.arange(len(parts))
    return parts[["spill"]].assign(
        part=part_numbers,
        entry=entry_states,
        end=[*entry_states[1:], end_state],
        closes=part_numbers == part_numbers[-1],
        seam=[0, *map(int, illegal_boundaries)],
    )


def _repair_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def repair_part(part: dict) -> dict:
        pointers = np.frombuffer(part["pointers"], np.uint16).reshape(
            -1, len(part["kinds"])
        )
        rows = zip(part["kinds"], part["roles"], part["texts"])
        edited = apply_edits(
            rows, pointers[part["entry"]].tolist(), part["end"], part["closes"]
        )
        return part | edited | {"illegal": part["illegal"] + part["seam"]}

    for batch in batches:
        yield pd.DataFrame(
            map(repair_part, batch.to_dict("records")), columns=list(_REPAIRED_FIELDS)
        )


def _merge_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = chain.from_iterable(batch.to_dict("records") for batch in batches)
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        hasher, audits, totals, separator = (
            hashlib.sha256(),
            [],
            dict.fromkeys(COUNT_COLUMNS, 0),
            "",
        )
        for part in parts:
            audits.append(part["audit"])
            totals = {name: total + part[name] for name, total in totals.items()}
            if part["lines"]:
                hasher.update((separator + part["lines"]).encode())
                separator = "\n"
        summary = {"audit": "".join(audits), "repaired_sha256": hasher.hexdigest()}
        yield pd.DataFrame([{"conv_id": conv_id, **totals, **summary}])
