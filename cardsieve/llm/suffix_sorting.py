"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Only suffixes at covered positions, 9 of every 64, are ranked up front. For any two positions,
some shift below 64 moves both into the cover. Suffixes that share their first 64 bytes can
therefore be ordered by comparing two of those ranks, however long their common prefix is. This
allows the suffix array to be built one bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

from cardsieve.llm.arrays import changes

COVER_PERIOD = 64
# A difference cover modulo 64: every residue is the difference of two of these.
DIFFERENCE_COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)
BUCKET_SUFFIXES = 1 << 13

_COVERED = np.isin(
    (np.arange(COVER_PERIOD)[:, None] + np.arange(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
# SHIFTS[i, j] is the smallest shift that moves both residues into the cover.
SHIFTS = (_COVERED[:, None, :] & _COVERED[None, :, :]).argmax(axis=2).astype(np.uint8)


def sliding_windows(text: bytes, width: int) -> np.ndarray:
    """Return a view of the ``width`` bytes at every position, zero-padded at the end."""
    return np.ndarray(len(text), f"S{width}", text + bytes(width), strides=(1,))


def _bucket_positions(
    text: bytes, positions: np.ndarray, bucket_size: int
) -> list[np.ndarray]:
    """Partition positions into buckets of about ``bucket_size``, ordered by two-byte prefix.

    Positions with the same prefix stay together, so a bucket may be larger.
    """
    prefixes = sliding_windows(text, 2)[positions].view(">u2").astype(np.uint16)
    order = np.argsort(prefixes, kind="stable")
    prefixes = prefixes[order]
    boundaries = np.unique(np.searchsorted(prefixes, prefixes[::bucket_size]))
    return np.split(positions[order], boundaries[1:])


def _tie_mask(group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that occur more than once in the sorted ``group_ids``."""
    is_group_start = changes(group_ids)
    return ~(is_group_start & np.roll(is_group_start, -1))


def _sort_by_prefix(
    prefixes: np.ndarray, bucket: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket sorted by prefix, and ascending group IDs that identify equal prefixes."""
    bucket_prefixes = prefixes[bucket]
    # Most suffixes differ within the first 8 bytes, which sort much faster as integers.
    sort_keys = bucket_prefixes.view(">u8")[:: COVER_PERIOD // 8].astype(np.uint64)
    order = np.argsort(sort_keys)
    is_group_start = changes(sort_keys[order])
    tied = np.flatnonzero(_tie_mask(sort_keys[order]))
    order[tied] = order[tied][np.argsort(bucket_prefixes[order[tied]], kind="stable")]
    is_group_start[tied] = changes(bucket_prefixes[order[tied]])
    return bucket[order], np.cumsum(is_group_start)


def compute_cover_ranks(text: bytes, bucket_size: int = BUCKET_SUFFIXES) -> np.ndarray:
    """Return the rank of each suffix within the difference cover sample, indexed by position.

    Positions past the end get decreasing negative ranks, so that shorter suffixes sort first.
    """
    sample = (np.arange(0, len(text), COVER_PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
    sample = sample[sample < len(text)]
    ranks = np.zeros(len(text) + COVER_PERIOD, np.int32)
    ranks[len(text) :] = -1 - np.arange(COVER_PERIOD)
    prefixes = sliding_windows(text, COVER_PERIOD)
    sorted_buckets = [
        _sort_by_prefix(prefixes, bucket)
        for bucket in _bucket_positions(text, sample, bucket_size)
    ]
    suffixes = np.concatenate([order for order, _ in sorted_buckets])
    is_group_start = np.concatenate(
        [changes(group_ids) for _, group_ids in sorted_buckets]
    )
    indices = np.arange(len(sample))
    prefix_len = COVER_PERIOD
    # Prefix doubling: a covered position shifted by a multiple of the period is also covered.
    while len(indices):
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, indices, 0))
        tied = _tie_mask(ranks[suffixes])
        indices, suffixes = indices[tied], suffixes[tied]
        shifted = suffixes + prefix_len
        shifted_ranks = np.where(
            shifted < len(text),
            ranks.take(shifted, mode="clip"),
            len(text) - 1 - shifted,
        )
        sort_keys = (ranks[suffixes].astype(np.int64) << 32) + shifted_ranks
        order = np.argsort(sort_keys)
        suffixes = suffixes[order]
        is_group_start = changes(sort_keys[order])
        prefix_len = 2 * prefix_len
    return ranks


def _resolve_ties(order: np.ndarray, group_ids: np.ndarray, ranks: np.ndarray) -> None:
    """Sort all equal-prefix groups in place with a vectorized quicksort on cover ranks."""
    indices = np.arange(len(order))
    rng = np.random.default_rng(0)
    while (tied := _tie_mask(group_ids)).any():
        indices = indices[tied]
        group_ids = group_ids[tied]
        suffixes = order[indices]
        starts = np.flatnonzero(changes(group_ids))
        sizes = np.diff(starts, append=len(group_ids))
        pivots = np.repeat(suffixes[starts + rng.integers(sizes)], sizes)
        shifts = SHIFTS[suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
        comparisons = np.sign(ranks[suffixes + shifts] - ranks[pivots + shifts])
        group_ids = 3 * np.repeat(starts, sizes) + comparisons
        permutation = np.argsort(group_ids, kind="stable")
        order[indices], group_ids = suffixes[permutation], group_ids[permutation]


def iter_sorted_buckets(
    text: bytes, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the suffix array for the given text positions, one bucket at a time."""
    ranks = compute_cover_ranks(text, bucket_size)
    prefixes = sliding_windows(text, COVER_PERIOD)
    for bucket in _bucket_positions(text, positions, bucket_size):
        order, group_ids = _sort_by_prefix(prefixes, bucket)
        _resolve_ties(order, group_ids, ranks)
        yield order
