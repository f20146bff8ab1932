"""Minimal perfect hashing of 64-bit keys using hash-and-displace (Pagh, 1999).

Keys are hashed into small buckets, and each bucket stores one *pilot*: the seed that maps its keys
to free slots or, for a single-key bucket, the bitwise complement of the slot. This maps ``n`` keys
to slots 0 to ``n - 1`` using two bytes per key, and each lookup reads one pilot.
"""

import numpy as np

PILOT_DTYPE = np.dtype("<i4")
KEYS_PER_BUCKET = 2

# The increment and the two multipliers of the SplitMix64 generator.
INCREMENT = 0x9E3779B97F4A7C15
MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(MULTIPLIERS[0])
    values = (values ^ values >> 27) * np.uint64(MULTIPLIERS[1])
    return values ^ values >> 31


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash keys to well-distributed fingerprints. The hash is bijective, so matches are exact."""
    return _mix(keys.astype(np.uint64) + np.uint64(INCREMENT))


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``num_keys`` keys."""
    return num_keys // KEYS_PER_BUCKET + 1


def bucket_indices(fingerprints: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each fingerprint."""
    return (fingerprints % np.uint64(bucket_count(num_keys))).astype(np.int64)


def slot_indices(
    fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each fingerprint's slot given its pilot. An unknown key maps to another key's slot."""
    hashed = _mix(
        fingerprints + pilots.astype(np.uint64) * np.uint64(INCREMENT)
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket, placing the largest first while most slots are still free."""
    num_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < num_keys:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = bucket_indices(fingerprints, num_keys)
    order = np.argsort(buckets)
    fingerprints = fingerprints[order]
    buckets = buckets[order]
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        members = fingerprints[bucket_sizes[buckets] == bucket_size].reshape(
            -1, bucket_size
        )
        while len(pending):
            slots = slot_indices(members, pilots[pending, None], num_keys)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            collision_free = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
            members = members[~collision_free]
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
