"""An adaptive radix tree over byte strings.

A node keeps the bytes that lead to it from its parent in one piece (path compression). Its
layout grows with the number of children: up to 16 are found by searching their first
bytes, up to 48 through a table of 256 slots, and more by their first byte directly.
"""

from __future__ import annotations

from collections.abc import Iterator

ROOMS = (4, 16, 48, 256)


class Node:
    __slots__ = ("path", "ends", "count", "room", "index", "kids")

    def __init__(self, path: bytes):
        self.path, self.ends = path, []
        self.count, self.room, self.index, self.kids = 0, ROOMS[0], bytearray(), []

    def find(self, byte: int) -> Node | None:
        """The child whose path starts with ``byte``."""
        if self.room <= 16:
            at = self.index.find(byte)
            return self.kids[at] if at >= 0 else None
        if self.room == 48:
            return self.kids[self.index[byte] - 1] if self.index[byte] else None
        return self.kids[byte]

    def add(self, kid: Node) -> None:
        """Add a child with a new first byte, in a larger layout if this one is full."""
        if self.count == self.room:
            self._grow()
        byte = kid.path[0]
        if self.room == 256:
            self.kids[byte] = kid
        elif self.room == 48:
            self.kids.append(kid)
            self.index[byte] = len(self.kids)
        else:
            self.index.append(byte)
            self.kids.append(kid)
        self.count += 1

    def replace(self, kid: Node) -> None:
        """Put ``kid`` in the place of the child with the same first byte."""
        byte = kid.path[0]
        at = self.index.find(byte) if self.room <= 16 else self.index[byte] - 1 if self.room == 48 else byte
        self.kids[at] = kid

    def children(self) -> Iterator[Node]:
        return (kid for kid in self.kids if kid is not None)

    def _grow(self) -> None:
        self.room = ROOMS[ROOMS.index(self.room) + 1]
        if self.room == 48:
            slots = bytearray(256)
            for at, byte in enumerate(self.index):
                slots[byte] = at + 1
            self.index = slots
        elif self.room == 256:
            self.kids = [self.kids[slot - 1] if slot else None for slot in self.index]


def insert(root: Node, key: bytes) -> Node:
    """The node where ``key`` ends, made if there is none yet."""
    node, at = root, 0
    while at < len(key):
        kid = node.find(key[at])
        if kid is None:
            kid = Node(key[at:])
            node.add(kid)
            return kid
        path = kid.path
        if not key.startswith(path, at):
            shared = next((i for i, (a, b) in enumerate(zip(path, key[at:at + len(path)])) if a != b), len(key) - at)
            upper = Node(path[:shared])
            kid.path = path[shared:]
            upper.add(kid)
            node.replace(upper)
            kid = upper
        node, at = kid, at + len(kid.path)
    return node
