"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A template's stride is its word count rounded up to a power of two. It is compared with sliding
windows (blocks) that are two strides long and one stride apart, so a notice always fits within one
block, regardless of line wrapping. A block matches if it contains enough of the template's
distinct words.

Words are ranked by ascending document frequency, and candidate pairs are generated with the
prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). Only built-in expressions are used. The texts are read once and never
shuffled; collected and broadcast data is bounded by the size of the templates.
"""

import json
import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import all_of, let
from candlemill.llm.corpus import doc_id, text_or_empty
from candlemill.llm.license_templates import PHRASES, TEMPLATES, Template
from candlemill.session import write_scratch

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIN_STRIDE = 8
_INDEX_SCHEMA = """array<struct<
    template: int, label: string, stride: int, needed: int, wanted: array<int>, names: array<int>
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each document for licence phrases and notices.

    Returns ``doc_id``, ``n_words``, ``phrases``, ``notices``, ``labels`` and ``score`` per row.
    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased, indexed
    from 0. ``phrases`` contains (``word``, ``label``) for the start of each phrase match.
    ``notices`` contains the results of :func:`find_matching_blocks` that name their licence. Both
    are sorted, as are their distinct ``labels``. The score is 1 if a phrase matches, otherwise the
    highest containment, or 0 if there are no notices.

    Null and empty texts have no words, and long texts are not truncated. Each input row produces
    one output row, even if its id is null or duplicated. Other columns are ignored. Empty input
    produces empty output.
    """
    corpus = _Corpus.read(docs, [*(template.text for template in templates), *phrases])
    notice = F.struct("first_word", "last_word", "label", "template", "containment")
    notices = (
        corpus.join(templates, threshold)
        .where("is_named")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )
    phrase_matches = corpus.rows.select(
        "row",
        "doc_id",
        F.size("tokens").cast("long").alias("n_words"),
        corpus.places(phrases).alias("phrases"),
    )
    matches = phrase_matches.join(notices, "row", "left").drop("row")
    max_containment = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    return matches.withColumn("notices", F.coalesce("notices", F.array())).withColumns(
        {
            "labels": F.sort_array(F.array_union("phrases.label", "notices.label")),
            "score": F.when(F.size("phrases") > 0, 1.0).otherwise(max_containment),
        }
    )


def find_matching_blocks(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return one row per (block, template) pair whose ``containment`` meets the threshold.

    Each row also has ``doc_id``, the block's ``first_word`` and ``last_word``, the ``template``
    index, its ``label``, and ``is_named``: whether the block contains all the template's names.
    """
    corpus = _Corpus.read(docs, [template.text for template in templates])
    return corpus.join(templates, threshold).drop("row")


def words_of(text: str) -> list[str]:
    """Split a template or phrase into words, lowercasing ASCII letters."""
    return re.findall(
        _WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def get_stride(template: Template) -> int:
    """Return the number of words between consecutive block starts for this template."""
    return max(_MIN_STRIDE, 1 << (len(words_of(template.text)) - 1).bit_length())


@dataclass(frozen=True)
class _Corpus:
    """Documents tokenized with the vocabulary of the templates and phrases.

    Attributes:
        rows: The ``row`` id, ``doc_id`` and ``tokens`` (one id per word, null if out of vocabulary).
        numbers: Maps each vocabulary word to its token id. Other words do not affect containment.
    """

    rows: DataFrame
    numbers: dict[str, int]

    @classmethod
    def read(cls, docs: DataFrame, search_texts: list[str]) -> "_Corpus":
        if not search_texts or not all(map(words_of, search_texts)):
            raise ValueError("Give at least one template, and none without words.")
        vocabulary = sorted({word for text in search_texts for word in words_of(text)})
        token_ids = {word: token_id for token_id, word in enumerate(vocabulary)}
        # Spark map lookups are linear scans, so hash the words into many small buckets.
        buckets = [{} for _ in vocabulary]
        for word, token_id in token_ids.items():
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = token_id
        lookup = _typed_literal(buckets, "array<map<string, int>>")
        lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
        tokens = F.transform(
            F.regexp_extract_all(lowercased, F.lit(_WORD), 0),
            lambda word: lookup[(F.crc32(word) % len(buckets)).cast("int")][word],
        )
        rows = docs.select(F.monotonically_increasing_id(), doc_id(), tokens)
        return cls(
            write_scratch(rows.toDF("row", "doc_id", "tokens"), "words"), token_ids
        )

    def places(self, phrases: Mapping[str, str]) -> Column:
        """Return the start position and label of each phrase match in a row's tokens."""
        tokens = F.col("tokens")

        def find_phrase(phrase: str, label: str) -> Column:
            phrase_ids = [self.numbers[word] for word in words_of(phrase)]
            starts = F.filter(
                F.sequence(F.lit(0), F.size(tokens) - 1),
                lambda i: all_of(
                    F.get(tokens, i + n) == token for n, token in enumerate(phrase_ids)
                ),
            )
            labelled = F.transform(starts, lambda i: F.struct(i, F.lit(label)))
            has_all_tokens = all_of(
                F.array_contains(tokens, token) for token in phrase_ids
            )
            return F.when(has_all_tokens, labelled.cast(schema)).otherwise(F.array())

        schema = "array<struct<word: bigint, label: string>>"
        matches = (find_phrase(*phrase) for phrase in phrases.items())
        return F.sort_array(F.concat(F.array().cast(schema), *matches))

    def join(self, templates: Sequence[Template], threshold: float) -> DataFrame:
        """Join blocks to matching templates, emitting each pair once, on its rarest shared word."""
        if not (templates and 0 < threshold <= 1):
            raise ValueError(
                "Give at least one template, and a threshold above 0 and up to 1."
            )
        ranks = self._ranks()
        entries = [
            _build_index_entry(i, template, ranks, threshold)
            for i, template in enumerate(templates)
        ]
        index = (
            self.rows.sparkSession.range(1, numPartitions=1)
            .select(F.inline(_typed_literal(entries, _INDEX_SCHEMA)))
            .select("*", _prefix("wanted", "needed").alias("wanted_place", "rank"))
        )
        probes = self._blocks(entries, ranks).select(
            "*", _prefix("held", "fewest").alias("held_place", "rank")
        )
        return (
            probes.join(F.broadcast(index), ["stride", "rank"])
            .where("size(held) >= needed")
            .where(
                "least(size(held) - held_place, size(wanted) - wanted_place) >= needed"
            )
            .withColumn("shared", F.array_intersect("held", "wanted"))
            .where("size(shared) >= needed AND array_min(shared) = rank")
            .selectExpr(
                *("row", "doc_id", "first_word", "last_word", "template", "label"),
                "size(shared) / size(wanted) AS containment",
                "size(array_except(names, shared)) = 0 AS is_named",
            )
        )

    def _ranks(self) -> dict[str, int]:
        """Rank the vocabulary by ascending document frequency."""
        doc_tokens = self.rows.select(
            F.explode(F.array_distinct("tokens")).alias("token")
        )
        doc_counts = dict(doc_tokens.groupBy("token").count().collect())
        sorted_words = sorted(
            self.numbers, key=lambda word: doc_counts.get(self.numbers[word], 0)
        )
        return {word: rank for rank, word in enumerate(sorted_words)}

    def _blocks(self, entries: list[dict], ranks: dict[str, int]) -> DataFrame:
        """Return blocks containing a template prefix word, with their sorted ranks in ``held``."""
        tokens = F.col("tokens")
        token_ranks = _typed_literal(
            [ranks[word] for word in self.numbers], "array<int>"
        )

        def filter_prefix_positions(
            index_entries: list[dict], positions: Column
        ) -> Column:
            prefixes = (
                e["wanted"][: len(e["wanted"]) - e["needed"] + 1] for e in index_entries
            )
            prefix_ranks = set().union(*prefixes)
            mask = _typed_literal(
                [ranks[word] in prefix_ranks for word in self.numbers], "array<boolean>"
            )
            return F.filter(positions, lambda position: F.get(mask, tokens[position]))

        def build_stride_blocks(stride: int, positions: Column) -> Column:
            stride_entries = [entry for entry in entries if entry["stride"] == stride]

            def build_block(start: Column) -> Column:
                ids = F.array_compact(
                    F.array_distinct(F.slice(tokens, start + 1, 2 * stride))
                )
                return F.struct(
                    F.lit(stride).alias("stride"),
                    F.lit(min(entry["needed"] for entry in stride_entries)).alias(
                        "fewest"
                    ),
                    start.alias("first_word"),
                    (F.least(start + 2 * stride, F.size(tokens)) - 1).alias(
                        "last_word"
                    ),
                    F.sort_array(
                        F.transform(ids, lambda token: token_ranks[token])
                    ).alias("held"),
                )

            def get_block_starts(position: Column) -> Column:
                start = position - position % stride
                return F.array(F.greatest(start - stride, F.lit(0)), start)

            starts = F.flatten(
                F.transform(
                    filter_prefix_positions(stride_entries, positions), get_block_starts
                )
            )
            return F.transform(F.array_distinct(starts), build_block)

        strides = sorted({entry["stride"] for entry in entries})
        blocks = let(
            filter_prefix_positions(entries, F.sequence(F.lit(0), F.size(tokens) - 1)),
            lambda positions: F.concat(
                *(build_stride_blocks(stride, positions) for stride in strides)
            ),
        )
        candidates = self.rows.where(F.size(tokens) > 0).select(
            "row", "doc_id", F.inline(blocks)
        )
        return candidates.where("size(held) >= fewest")


def _build_index_entry(
    template_id: int, template: Template, ranks: dict[str, int], threshold: float
) -> dict:
    """Build a template's entry with sorted word ranks (``wanted``) and min overlap (``needed``)."""
    words = set(words_of(template.text))
    names = set(words_of(template.names))
    if not names <= words:
        raise ValueError(f"The names of {template} are not all in its text.")
    return {
        "template": template_id,
        "label": template.label,
        "stride": get_stride(template),
        "needed": next(n for n in range(len(words) + 1) if n / len(words) >= threshold),
        "wanted": sorted(ranks[word] for word in words),
        "names": [ranks[word] for word in names],
    }


def _prefix(ranks_col: str, min_overlap_col: str) -> Column:
    """Explode the prefix into (position, rank) rows. Any match must share one of these ranks."""
    return F.posexplode(
        F.slice(ranks_col, 1, F.size(ranks_col) - F.col(min_overlap_col) + 1)
    )


def _typed_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
