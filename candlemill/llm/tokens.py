"""Tokenize documents and split their token ids into pieces."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from candlemill.llm.arrays import (
    WordCache,
    list_offsets,
    concat_ranges,
    slice_by_budget,
    slice_texts,
)
from candlemill.llm.corpus import doc_id, text_or_empty

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_BYTES_PER_CALL = 2048
_PUNCTUATION = ".,;:!?"
_SIMPLE_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]?$"
# Synthetic text covering cases where tokenizers differ on whitespace, case and punctuation.
_PROBE_TEXT = " It's  3 14\tp.m. ,\n\nÉté, naïve; re- use: '\rs e \u0301 New York.\x0b日本 語\x0cOh? No! "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into pieces of up to ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset within the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece containing
    only ``end_id``. Every row is encoded, including rows with a null or duplicate id.
    The tokenizer file is read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                ids, offsets = worker_state["encoder"].encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        encode_batches, PIECES_SCHEMA
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(max_length, doc_lengths[doc_index] - piece_index * max_length)
    offsets = 4 * np.concatenate([[0], np.cumsum(lengths)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4", copy=False))]
    packed = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_index),
            piece_index.astype(np.int32),
            piece_index * max_length,
            lengths,
            packed,
        ],
        ["doc_id", "piece", "start", "length", "ids"],
    )


class Encoder:
    """Encodes batches of texts into token ids.

    Some tokenizers discard whitespace, ignore case and split off trailing punctuation. For these,
    only normalized words missing from the cache are tokenized, which avoids most of the work.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._look_up = WordCache(self._ask).look_up
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([_PROBE_TEXT, *added_tokens, *map(str.upper, added_tokens)])
        self._goes_by_word = self._by_word(probes).equals(self._ask(probes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        ids = self._by_word(texts) if self._goes_by_word else self._ask(texts)
        return ids.flatten().to_numpy(), list_offsets(ids)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(
            texts, lambda words: _encode_by_word(_normalize_words(words), self._look_up)
        )

    def _ask(self, texts: pa.Array) -> pa.Array:
        ids, counts = [np.empty(0, np.uint32)], [[0]]
        for chunk in slice_by_budget(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            batch = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        offsets = np.cumsum(np.concatenate(counts), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once and reassemble the token ids for each text."""
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(list_offsets(words)), ids.values)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase simple words and add a space before trailing punctuation; leave others as is."""
    letters = pc.ascii_rtrim(words, _PUNCTUATION)
    punctuation = pc.if_else(
        pc.equal(letters, words), "", pc.utf8_slice_codeunits(words, -1)
    )
    normalized = pc.binary_join_element_wise(pc.ascii_lower(letters), punctuation, " ")
    return pc.if_else(
        pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN), normalized, words
    )
