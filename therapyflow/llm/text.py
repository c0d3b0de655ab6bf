"""Vectorized word splitting and hashing for Arrow batches of text."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bit masks that select the first 0 to 8 bytes of a little-endian 64-bit integer.
_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
# Sized so that a block's working arrays fit in the CPU cache.
_WORDS_PER_BLOCK = 2**14


@dataclass(frozen=True)
class Runs:
    """Contiguous segments (runs) of a flat array, such as the words of each text in a batch."""

    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, sizes: np.ndarray) -> "Runs":
        return cls(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the run that contains each element."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def place(self) -> np.ndarray:
        """The offset of each element within its run."""
        return np.arange(self.bounds[-1]) - self.bounds[self.owner]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the integer `values`, one per element, within each run."""
        return np.diff(Runs.of_sizes(values).bounds[self.bounds])

    def lists(self, values: np.ndarray | pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.StringArray, Runs]:
    """Return the flattened words of all texts and one run per text. Null texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), Runs.of_sizes(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that maps 0 to 0."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return a uint64 hash of each word, reading the Arrow buffer in 8-byte chunks."""
    if not len(words):
        return np.empty(0, np.uint64)
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset)
    padded = data.to_pybytes() + bytes(8)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        masked = uint64_view[starts] & _BYTE_MASKS.take(remaining_bytes, mode="clip")
        return splitmix64_finalize(
            splitmix64_finalize(masked) + remaining_bytes.view(np.uint64)
        )

    block_hashes = []
    for block_start in range(0, len(words), _WORDS_PER_BLOCK):
        block_bounds = bounds[block_start : block_start + _WORDS_PER_BLOCK + 1].astype(
            np.int64
        )
        starts, lengths = block_bounds[:-1], np.diff(block_bounds)
        hashes = hash_chunks(starts, lengths)
        long_word_idx = np.flatnonzero(lengths >= 8)
        tail_runs = Runs.of_sizes(lengths[long_word_idx] // 8)
        word_idx = long_word_idx[tail_runs.owner]
        byte_offsets = 8 * (tail_runs.place + 1)
        tail_hashes = hash_chunks(
            starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_word_idx] += np.add.reduceat(tail_hashes, tail_runs.bounds[:-1])
        block_hashes.append(hashes)
    return np.concatenate(block_hashes)
