"""NumPy and Arrow helpers used within a task: tokenization, hashing and ragged ranges."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def row_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about 1 MB of text each. A larger text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = SLICE_BYTES + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Split flat values into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def scrambled(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine each sliding window of ``ngram_size`` hashes into a single hash."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = np.full(num_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_ngrams]
    return scrambled(combined)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    vocabulary: pa.Array  # distinct words
    ids: np.ndarray  # vocabulary index of each word
    bounds: np.ndarray  # word offsets: text i spans ids[bounds[i]:bounds[i + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]

    def ngram_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start index of every n-gram that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.sizes - ngram_size + 1, 0)
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> TokenizedTexts:
    """Tokenize UTF-8 texts on ASCII separators. ``lower`` lowercases A-Z only."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    first_idx = np.flatnonzero(in_word & ~continues_word[:-1])
    last_idx = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = raw.translate(bytes(range(256)).lower() if lower else None, separators)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(last_idx + 1 - first_idx)),
        pa.py_buffer(word_bytes),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(first_idx), buffers
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(first_idx, offsets)
    )
