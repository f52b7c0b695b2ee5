"""Encode texts with both a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candlemill.llm.arrays import WordCache

_SPACE = ord(" ")
# In UTF-8, every whitespace character starts with one of these bytes.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(9, 14), *range(28, 33), 194, 225, 226, 227]
)
# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)).difference(_PRINTABLE)), 256)
)


class TokenizerPair:
    """Two tokenizers and their mappings from token id to bytes.

    If neither has tokens that can span a word boundary (the usual case), texts are split into
    words and only words missing from the cache are tokenized.
    """

    def __init__(self, definition: str, model_proto: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(definition)
        self._b = SentencePieceProcessor(model_proto=model_proto)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self.a_bytes = pa.array(map(self._entry_bytes, range(self._a.get_vocab_size())))
        self.b_bytes = pa.array(map(self._piece_bytes, range(len(self._b))))
        self.id_type = np.min_scalar_type(max(len(self.a_bytes), len(self.b_bytes)))
        self._goes_by_word = self._stays_within_words(json.loads(definition))
        self._memory = WordCache(self._ask)

    def twins(self) -> np.ndarray:
        """Map each id in A to the id in B with the same bytes, or -1 if there is none.

        Regular pieces take precedence over byte-fallback tokens.
        """
        piece_bytes = self.b_bytes.to_pylist()
        fallback_first = sorted(
            range(len(piece_bytes)), key=self._b.is_byte, reverse=True
        )
        bytes_to_id = {piece_bytes[token_id]: token_id for token_id in fallback_first}
        return np.array(
            [bytes_to_id.get(token, -1) for token in self.a_bytes.to_pylist()], np.int32
        )

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the A and B token ids of byte strings that are empty or start with a space.

        A text gets empty id lists unless both tokenizations round-trip to its exact bytes.
        """
        words, text_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        encodings = self._memory.look_up(dict_encoded.dictionary)
        is_lossy = encodings.is_null().to_numpy(zero_copy_only=False)[
            dict_encoded.indices.to_numpy()
        ]
        n_words = np.diff(text_offsets)
        is_valid = (
            np.diff(np.concatenate([[0], np.cumsum(is_lossy)])[text_offsets]) == 0
        )
        valid_indices = dict_encoded.indices.filter(np.repeat(is_valid, n_words))
        text_offsets = np.concatenate([[0], np.cumsum(n_words * is_valid)])
        id_lists = (encodings.field(side).take(valid_indices) for side in "ab")
        return tuple(
            pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
            for ids in id_lists
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words, each with its leading space, and the index of each text's first word."""
        text_offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(texts).to_numpy())]
        )
        text_bytes = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        if self._goes_by_word:
            spaces = np.flatnonzero(text_bytes[1:-1] == _SPACE) + 1
            prev_bytes = text_bytes[spaces - 1]
            next_bytes = text_bytes[spaces + 1]
            is_boundary[spaces] = (prev_bytes != _SPACE) & ~_IS_WHITESPACE_LEAD_BYTE[
                next_bytes
            ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(text_bytes)]
        return pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ), word_offsets.searchsorted(text_offsets)

    def _ask(self, words: pa.Array) -> pa.StructArray:
        """Tokenize each word into ``a`` and ``b`` ids, or null if either fails to round-trip."""
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        a_ids = self._lists(
            [self._a.encode(text, add_special_tokens=False).ids for text in texts]
        )
        b_ids = self._lists(self._b.encode([text[1:] for text in texts], num_threads=1))
        is_valid = pc.and_(
            _decodes_to_words(a_ids, self.a_bytes, words),
            _decodes_to_words(b_ids, self.b_bytes, words),
        )
        return pa.StructArray.from_arrays(
            [a_ids, b_ids], ["a", "b"], mask=pc.invert(is_valid)
        )

    def _lists(self, ids: list[list[int]]) -> pa.ListArray:
        values = np.fromiter(chain.from_iterable(ids), self.id_type)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, ids)], dtype=np.int32), values
        )

    def _entry_bytes(self, token_id: int) -> bytes:
        token = self._a.id_to_token(token_id) or ""
        return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1", errors="replace")

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        if self._b.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    def _stays_within_words(self, definition: dict) -> bool:
        pre_tokenizer = definition["pre_tokenizer"] or {}
        return (
            definition["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and all(token["special"] for token in definition["added_tokens"])
            and not any(
                re.search(b"[^ ] ", piece) for piece in self.b_bytes.to_pylist()
            )
        )


def _decodes_to_words(
    ids: pa.ListArray, token_bytes: pa.Array, words: pa.Array
) -> pa.Array:
    tokens = pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values))
    return pc.equal(pc.binary_join(tokens, b""), words)
