"""A cuckoo filter that keeps its keys, so that it can verify, delete and grow."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Maps live digests (hex text of 32 characters or more) to values.

    A digest belongs in one of two buckets. Each bucket has SLOTS slots with a 16-bit
    tag, and beside every tag the digest and value it stands for. A lookup compares
    tags first; a hit counts only if the stored digest is equal. When an insertion
    moves MAX_MOVES entries without finding a free slot, the index doubles its buckets
    and inserts all stored digests again.
    """

    def __init__(self, buckets: int = 64) -> None:
        self._clear(1 << (max(buckets, 2) - 1).bit_length())

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags: list[list[int]] = [[] for _ in range(buckets)]
        self.content: list[list[list]] = [[] for _ in range(buckets)]
        self.size = 0

    def _tag(self, digest: str) -> int:
        return int(digest[16:20], 16) + 1

    def _home(self, digest: str) -> int:
        return int(digest[:16], 16) & self.mask

    def _other(self, bucket: int, tag: int) -> int:
        # Exclusive-or with a value of the tag alone leads back again from either bucket.
        return bucket ^ (tag * 0x5BD1E995 & self.mask)

    def _find(self, digest: str) -> tuple[int, int] | None:
        tag, home = self._tag(digest), self._home(digest)
        for bucket in (home, self._other(home, tag)):
            if tag in self.tags[bucket]:
                for slot, entry in enumerate(self.content[bucket]):
                    if entry[0] == digest:
                        return bucket, slot
        return None

    def get(self, digest: str) -> Any:
        """The value of a live digest, or None."""
        at = self._find(digest)
        return self.content[at[0]][at[1]][1] if at else None

    def put(self, digest: str, value: Any) -> None:
        """Insert a digest, or replace the value of a live one."""
        if at := self._find(digest):
            self.content[at[0]][at[1]][1] = value
            return
        entry, tag, bucket = [digest, value], self._tag(digest), self._home(digest)
        if len(self.tags[bucket]) >= SLOTS:
            bucket = self._other(bucket, tag)
        for move in range(MAX_MOVES):
            if len(self.tags[bucket]) < SLOTS:
                self.tags[bucket].append(tag)
                self.content[bucket].append(entry)
                self.size += 1
                return
            slot = move % SLOTS
            tag, self.tags[bucket][slot] = self.tags[bucket][slot], tag
            entry, self.content[bucket][slot] = self.content[bucket][slot], entry
            bucket = self._other(bucket, tag)
        stored = [*self, entry]
        self._clear(2 * len(self.tags))
        for digest, value in stored:
            self.put(digest, value)

    def remove(self, digest: str) -> bool:
        """Delete a live digest; False if it isn't there."""
        if not (at := self._find(digest)):
            return False
        del self.tags[at[0]][at[1]], self.content[at[0]][at[1]]
        self.size -= 1
        return True

    def __len__(self) -> int:
        return self.size

    def __iter__(self) -> Iterator[list]:
        for bucket in self.content:
            yield from bucket
