"""A cuckoo filter (Fan et al., CoNEXT 2014) that stores full keys, used as a digest index shard."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from random import Random

DIGEST_BYTES = 32

_BUCKET_SLOTS = 4
_MAX_EVICTIONS = 200
_TAG_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """A multiset of SHA-256 digests.

    Each digest has a 16-bit tag (fingerprint) in one of two candidate buckets; tag 0 marks an empty
    slot. Each slot also stores the full key and its count. These rule out false positives, make
    deletion safe, and allow the filter to be rebuilt at twice the capacity when it overflows.
    """

    def __init__(self, n_buckets: int = 16) -> None:
        if n_buckets < 1 or n_buckets & (n_buckets - 1):
            raise ValueError("n_buckets must be a power of two")
        self._random = Random(0)
        self._allocate(n_buckets)

    @classmethod
    def restore(cls, tags: bytes, keys: bytes, counts: bytes) -> CuckooFilter:
        """Deserialize a filter from the output of ``state``."""
        restored = cls()
        restored._tags, restored._counts = array("H", tags), array("q", counts)
        restored._keys = bytearray(keys)
        return restored

    def state(self) -> dict[str, bytes]:
        """Serialize the filter as keyword arguments for ``restore``."""
        return {
            "tags": bytes(self._tags),
            "keys": bytes(self._keys),
            "counts": bytes(self._counts),
        }

    @property
    def n_buckets(self) -> int:
        """The current number of buckets."""
        return len(self._tags) // _BUCKET_SLOTS

    def __len__(self) -> int:
        return len(self._tags) - self._tags.count(0)

    def items(self) -> Iterator[tuple[bytes, int]]:
        """Iterate over the stored ``(digest, count)`` pairs."""
        return (
            (self._key(slot), count) for slot, count in enumerate(self._counts) if count
        )

    def may_contain(self, digest: bytes) -> bool:
        """Test membership using tags only, with rare false positives and no false negatives."""
        return any(True for _ in self._tag_hits(digest))

    def count(self, digest: bytes) -> int:
        """Return the exact count of a digest, or 0 if it is absent."""
        slot = self._verified_hit(digest)
        return 0 if slot is None else self._counts[slot]

    def change(self, digest: bytes, delta: int) -> None:
        """Add ``delta`` to a digest's count, removing the digest if it drops to zero or below."""
        slot = self._verified_hit(digest)
        if slot is None:
            if delta > 0:
                self._insert(digest, delta)
        elif self._counts[slot] + delta > 0:
            self._counts[slot] += delta
        else:
            self._store(slot, 0, bytes(DIGEST_BYTES), 0)

    def _insert(self, digest: bytes, count: int) -> None:
        tag, buckets = self._home(digest)
        for _ in range(_MAX_EVICTIONS):
            free_slot = next(self._slots_with(0, buckets), None)
            if free_slot is not None:
                self._store(free_slot, tag, digest, count)
                return
            bucket = self._random.choice(buckets)
            slot = bucket * _BUCKET_SLOTS + self._random.randrange(_BUCKET_SLOTS)
            evicted = self._tags[slot], self._key(slot), self._counts[slot]
            self._store(slot, tag, digest, count)
            tag, digest, count = evicted
            buckets = (self._other_bucket(bucket, tag),)
        entries = [*self.items(), (digest, count)]
        self._allocate(2 * self.n_buckets)
        for entry in entries:
            self._insert(*entry)

    def _verified_hit(self, digest: bytes) -> int | None:
        return next(
            (slot for slot in self._tag_hits(digest) if self._key(slot) == digest), None
        )

    def _tag_hits(self, digest: bytes) -> Iterator[int]:
        return self._slots_with(*self._home(digest))

    def _slots_with(self, tag: int, buckets: tuple[int, ...]) -> Iterator[int]:
        for bucket in buckets:
            for slot in range(bucket * _BUCKET_SLOTS, (bucket + 1) * _BUCKET_SLOTS):
                if self._tags[slot] == tag:
                    yield slot

    def _home(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        if len(digest) != DIGEST_BYTES:
            raise ValueError(f"a digest has {DIGEST_BYTES} bytes, not {len(digest)}")
        tag = int.from_bytes(digest[:2]) or 1
        bucket = int.from_bytes(digest[2:10]) % self.n_buckets
        return tag, (bucket, self._other_bucket(bucket, tag))

    def _other_bucket(self, bucket: int, tag: int) -> int:
        return (bucket ^ tag * _TAG_HASH_MULTIPLIER) % self.n_buckets

    def _key(self, slot: int) -> bytes:
        return bytes(self._keys[slot * DIGEST_BYTES : (slot + 1) * DIGEST_BYTES])

    def _store(self, slot: int, tag: int, digest: bytes, count: int) -> None:
        self._tags[slot], self._counts[slot] = tag, count
        self._keys[slot * DIGEST_BYTES : (slot + 1) * DIGEST_BYTES] = digest

    def _allocate(self, n_buckets: int) -> None:
        n_slots = n_buckets * _BUCKET_SLOTS
        self._tags, self._counts = array("H", [0]) * n_slots, array("q", [0]) * n_slots
        self._keys = bytearray(n_slots * DIGEST_BYTES)
