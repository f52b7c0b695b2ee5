"""Test token IDs against the reference tokenizer, and sequence packing against known bounds."""

import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import queries
from candlemill.llm.genetic import Island
from candlemill.llm.packing import GeneticSearchConfig, assemble_sequences, pack_pieces
from candlemill.llm.tokens import token_pieces, tokenizer_path
from tests.helpers import make_df
from tests.llm.helpers import documents, sample

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's <|endoftext|>e\u0301 \u0301ΟΔΟΣ\u00a012 😀\x1c!",
    "long " * 3000,
]


def reference_chunks(rows, vocabulary, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path(vocabulary))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, chunk_index, np.array(
                ids[start : start + max_length], "<u4"
            ).tobytes()


@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_crossover_produces_complete_packings_within_capacity(lengths):
    island = Island(np.array(lengths), 50, np.random.default_rng(0))
    population = island.found(3)
    for _ in range(5):
        population.append(island.cross(population[-1], population[0]))
        bin_loads = np.bincount(population[-1], lengths)
        assert 0 < bin_loads.min() <= bin_loads.max() <= 50


def test_genetic_search_beats_best_fit_decreasing(spark):
    lengths = [44, 32, 24] * 30
    (greedy_packing,) = Island(np.array(lengths), 100, np.random.default_rng(0)).found(
        1
    )
    packed_df = pack_pieces(
        make_df(spark, "length int", zip(lengths)),
        100,
        GeneticSearchConfig(children=200),
    )
    assert (
        30
        <= packed_df.select("sequence_id").distinct().count()
        < greedy_packing.max() + 1
    )


def test_small_input_is_packed_optimally(spark):
    def count_next_fit_sequences(lengths):
        count, remaining = 0, 0
        for length in lengths:
            count, remaining = (
                (count, remaining - length)
                if length <= remaining
                else (count + 1, 100 - length)
            )
        return count

    lengths = [44, 44, 32, 32, 24, 24, 70, 30]
    packed_df = pack_pieces(make_df(spark, "length int", zip(lengths)), 100)
    min_sequences = min(map(count_next_fit_sequences, permutations(lengths)))
    assert packed_df.select("sequence_id").distinct().count() == min_sequences


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unpacked_sequences_match_tokenizer_ids(spark, data_root, vocabulary):
    texts = [row["text"] for row in sample(f"{data_root}/sf0.001", "documents")]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, texts[1])]
    chunks_df = token_pieces(
        documents(spark, rows), tokenizer_path(vocabulary), 512, end_id=1
    )
    actual = Counter()
    for row in assemble_sequences(
        pack_pieces(chunks_df, 512, GeneticSearchConfig(shard_pieces=150))
    ).collect():
        assert len(row.ids) == 4 * row.length <= 4 * 512
        end_offsets = [chunk.offset for chunk in row.pieces[1:]] + [row.length]
        for (offset, doc_id, chunk_index), end in zip(row.pieces, end_offsets):
            actual[doc_id, chunk_index, bytes(row.ids[4 * offset : 4 * end])] += 1
    assert actual == Counter(reference_chunks(rows, vocabulary, 512))


def test_query_wastes_less_than_two_sequences_of_capacity(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(row["doc_id"], row["text"]) for row in sample(folder, "documents")]
    actual = queries.pack_sequences(spark, folder).collect()
    assert sorted(row[:5] for row in actual) == sorted(
        (doc_id, chunk_index, 4096 * chunk_index, len(ids) // 4, zlib.crc32(ids))
        for doc_id, chunk_index, ids in reference_chunks(rows, queries.VOCABULARY, 4096)
    )
    assert (
        len({row.sequence_id for row in actual})
        < sum(row.length for row in actual) / 4096 + 2
    )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, "length int", [(None,), (0,), (5,), (11,)]), 10)
