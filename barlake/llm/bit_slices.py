"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

from collections.abc import Iterator

import numpy as np

_LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_BLOCKS_PER_BATCH = 16_384

# Fingerprints in a bucket tend to share adjacent bits, so each sweep reads every eighth bit plane.
_SWEEPS = np.arange(64).reshape(8, 8).T.reshape(8, 4, 2).tolist()


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each unsigned 64-bit word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack every 64 bits along the last axis into one word. The inverse of ``unpack_bits``."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``(i, j)`` within Hamming distance ``radius``, in bounded batches.

    Only pairs with ``starts[i] <= j < stops[i]`` are considered. Fingerprints are stored as bit
    planes: ``planes[b, k]`` holds bit ``b`` of the 64 fingerprints in block ``k``, one per lane.
    """
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES))).T
    )
    block_counts = np.where(
        starts < stops, (stops - 1) // _LANES - starts // _LANES + 1, 0
    )
    offsets = np.r_[0, np.cumsum(block_counts)]
    for batch_start in range(0, offsets[-1], _BLOCKS_PER_BATCH):
        pair_ids = np.arange(
            batch_start, min(batch_start + _BLOCKS_PER_BATCH, offsets[-1])
        )
        probes = np.searchsorted(offsets, pair_ids, side="right") - 1
        blocks = starts[probes] // _LANES + pair_ids - offsets[probes]
        base = blocks * _LANES
        masks = _lane_mask_from(starts[probes] - base) & ~_lane_mask_from(
            stops[probes] - base
        )
        matches, masks = _find_within_radius(
            planes, fingerprints[probes], blocks, masks, radius
        )
        match_idx, lane_idx = np.nonzero(unpack_bits(masks))
        yield probes[matches[match_idx]], base[matches[match_idx]] + lane_idx


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    mask = _ALL_LANES << first_lane.clip(0, _LANES - 1).astype(np.uint64)
    return np.where(first_lane < _LANES, mask, np.uint64(0))


def _find_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the (probe, block) pairs with a match within ``radius``.

    ``counter[d]`` holds binary digit ``d`` of all 64 distances. Each step adds two XOR planes
    using a carry-save adder. The counters are biased to overflow when a distance exceeds the
    radius, which masks out that lane. Pairs with no active lanes are pruned.
    """
    num_digits = max(radius.bit_length(), 1)
    bias = 2**num_digits - 1 - radius
    counter = np.zeros((num_digits, len(probes)), np.uint64)
    counter[[digit for digit in range(num_digits) if bias >> digit & 1]] = _ALL_LANES
    pair_ids = np.arange(len(probes))
    for sweep in _SWEEPS:
        for bit_pair in sweep:
            diff_a, diff_b = (
                planes[bit, blocks] ^ -(probes >> bit & 1) for bit in bit_pair
            )
            partial_sum = diff_a ^ diff_b
            carry = (diff_a & diff_b) | (partial_sum & counter[0])
            counter[0] ^= partial_sum
            for digit in range(1, num_digits):
                counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            masks = masks & ~carry
        active = np.flatnonzero(masks)
        pair_ids, probes, blocks, masks = (
            pair_ids[active],
            probes[active],
            blocks[active],
            masks[active],
        )
        counter = counter[:, active]
    return pair_ids, masks
