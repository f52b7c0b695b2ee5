"""Byte-level alignment of two tokenizations of the same concatenated texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Separators after a serialized id: within a side, after side A, after side B, and at end of text.
_SEPARATORS = (",", "|", ";", "")


class Tokens(NamedTuple):
    """One tokenization of a batch of texts.

    Attributes:
        ids: The concatenated token ids of all texts.
        offsets: The index of each text's first token, plus a final end offset.
        lengths: The byte length of each vocabulary token, indexed by id.
    """

    ids: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray


class Links(NamedTuple):
    """Alignment links: pairs of tokens with overlapping byte spans, in byte order.

    Attributes:
        a: The first tokenization.
        b: The second tokenization.
        a_place: The index of each link's token in ``a``.
        b_place: The index of each link's token in ``b``.
        closes: Whether each link's tokens end at the same byte, which ends an alignment group.
        offsets: The index of each text's first link, plus a final end offset.
    """

    a: Tokens
    b: Tokens
    a_place: np.ndarray
    b_place: np.ndarray
    closes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between(cls, a: Tokens, b: Tokens) -> "Links":
        """Split the bytes at the token boundaries of both sides and build one link per span."""
        a_ends, b_ends = (np.cumsum(side.lengths.take(side.ids)) for side in (a, b))
        byte_flags = np.zeros(a_ends[-1:].sum() + 1, np.uint8)
        byte_flags[a_ends] = 1
        byte_flags[b_ends] += 2
        end_flags = byte_flags.compress(byte_flags > 0)
        a_indices, b_indices = (
            np.cumsum(bit, dtype=np.intp) - bit
            for bit in (end_flags & 1, end_flags >> 1)
        )
        return cls(
            a,
            b,
            a_indices,
            b_indices,
            end_flags == 3,
            a_indices.searchsorted(a.offsets),
        )

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token ids of each link."""
        return self.a.ids.take(self.a_place), self.b.ids.take(self.b_place)

    def is_alone(self) -> np.ndarray:
        """Return a mask of the links that are one-to-one alignments."""
        return self.closes & np.roll(self.closes, 1)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-link values for each text."""
        totals = np.add.reduceat(np.append(values, False), self.offsets, dtype=np.int64)
        return totals[:-1] * (np.diff(self.offsets) > 0)

    def written(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, given the :func:`id_spellings`."""
        a_sizes = np.diff(self.a_place.compress(self.closes), prepend=-1)
        b_sizes = np.diff(self.b_place.compress(self.closes), prepend=-1)
        run_lengths = np.column_stack([a_sizes, b_sizes]).ravel()
        is_b = np.repeat(np.tile([False, True], len(a_sizes)), run_lengths)
        codes = np.empty(len(is_b), np.int32)
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = (
            self.a.ids,
            self.b.ids,
        )
        codes *= len(_SEPARATORS)
        run_ends = np.cumsum(run_lengths) - 1
        text_offsets = self.a.offsets + self.b.offsets
        codes[run_ends[0::2]] += 1
        codes[run_ends[1::2]] += 2
        codes[np.unique(text_offsets)[1:] - 1] += 1
        pieces = pa.ListArray.from_arrays(
            text_offsets.astype(np.int32), id_strings.take(codes)
        )
        return pc.binary_join(pieces, "")


def id_spellings(vocab_size: int) -> pa.Array:
    """Build a lookup table of every id as a decimal string followed by each separator."""
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(vocab_size) for sep in _SEPARATORS]
    )
