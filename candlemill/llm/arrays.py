"""Array helpers that keep per-task memory usage bounded."""

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TEXT_BYTES_PER_BATCH = 4 << 20
_MOST_REMEMBERED_BYTES = 48 << 20


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices that cost at most ``budget`` or contain a single item."""
    cum_costs = np.concatenate([[0], np.cumsum(costs, dtype=np.int64)])
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_costs, cum_costs[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Split an array of non-null texts into slices of a few megabytes each."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_BATCH)


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an array of ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened values, plus the final end offset."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single binary value that can be shuffled."""
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def unpack_arrays(packed: pa.Scalar) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack_arrays`."""
    with np.load(io.BytesIO(packed.as_py())) as arrays:
        return list(arrays.values())


class WordCache:
    """A per-word cache for an expensive function, cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._ask = compute
        self._words = self._answers = None

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing cache misses. Words must be distinct."""
        if (
            not self._words
            or self._words.nbytes + self._answers.nbytes > _MOST_REMEMBERED_BYTES
        ):
            self._words, self._answers = words, self._ask(words)
            return self._answers
        # This argument order builds the hash table on the smaller of the two sets.
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[hits]] = hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words, self._answers = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._answers, self._ask(new_words)]),
        )
        return self._answers.take(cache_indices)
