"""A cuckoo filter over 64-bit digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from collections.abc import Collection

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
EMPTY_SLOT = 0


class CuckooFilter:
    """A table of 16-bit fingerprints, each stored in one of two candidate buckets of four slots.

    There are no false negatives, and the false positive rate is about 1 in 8,000. Only a digest
    that was inserted may be deleted.
    """

    def __init__(self, table: bytes = bytes(2 * 2 * SLOTS_PER_BUCKET)) -> None:
        self._slots: list[int] = np.frombuffer(table, "<u2").tolist()
        self._nests = len(self._slots) // SLOTS_PER_BUCKET

    def __bytes__(self) -> bytes:
        return np.array(self._slots, "<u2").tobytes()

    def __contains__(self, digest: int) -> bool:
        fingerprint, buckets = self._locate(digest)
        return self._find(fingerprint, buckets) is not None

    def insert(self, digest: int) -> bool:
        """Insert a digest, returning False on overflow.

        After an overflow, one fingerprint is missing until the filter is rebuilt with `grown`.
        """
        fingerprint, buckets = self._locate(digest)
        for kick in range(MAX_KICKS):
            slot = self._find(EMPTY_SLOT, buckets)
            if slot is not None:
                self._slots[slot] = fingerprint
                return True
            slot = (
                buckets[0] * SLOTS_PER_BUCKET + (fingerprint + kick) % SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            buckets = [self._other_nest(buckets[0], fingerprint)]
        return False

    def delete(self, digest: int) -> None:
        self._slots[self._find(*self._locate(digest))] = EMPTY_SLOT

    def grown(self, digests: Collection[int]) -> "CuckooFilter":
        """Return a filter with at least twice the capacity.

        Fingerprints cannot be rehashed, so all original digests are required.
        """
        resized = CuckooFilter(bytes(2 * 2 * len(self._slots)))
        return resized if all(map(resized.insert, digests)) else resized.grown(digests)

    def _locate(self, digest: int) -> tuple[int, list[int]]:
        fingerprint = (digest >> 48) % 0xFFFF + 1
        bucket = (digest >> 24) % self._nests
        return fingerprint, [bucket, self._other_nest(bucket, fingerprint)]

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 >> 8) % self._nests

    def _find(self, value: int, buckets: list[int]) -> int | None:
        for bucket in buckets:
            entries = self._slots[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if value in entries:
                return bucket * SLOTS_PER_BUCKET + entries.index(value)
        return None
