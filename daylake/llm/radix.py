"""An adaptive radix tree over byte keys of whole steps, such as the turns of a conversation.

A node holds the bytes that all keys below it share from there on, and its layout grows with its children: a short list of
bytes to search, then an index over all 256 bytes, then a slot for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SEARCHED, INDEXED = 16, 48
_NONE = 255


class Node:
    """``end`` is the number of the key that ends here, or -1, and ``sample`` that of any key below."""

    __slots__ = ("prefix", "end", "sample", "slots", "kids")

    def __init__(self, prefix: bytes, end: int, sample: int):
        self.prefix, self.end, self.sample = prefix, end, sample
        self.slots: bytearray | None = bytearray()
        self.kids: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.slots is None:
            return self.kids[byte]
        at = self.slots.find(byte) if len(self.kids) <= SEARCHED else self.slots[byte]
        return self.kids[at] if 0 <= at != _NONE else None

    def place(self, byte: int, kid: Node) -> None:
        """Put a child in the place of the one with this byte, or add it."""
        if self.slots is None:
            self.kids[byte] = kid
            return
        at = self.slots.find(byte) if len(self.kids) <= SEARCHED else self.slots[byte]
        if 0 <= at != _NONE:
            self.kids[at] = kid
            return
        if len(self.kids) < SEARCHED:
            self.slots.append(byte)
        elif len(self.kids) < INDEXED:
            if len(self.kids) == SEARCHED:
                index = bytearray([_NONE]) * 256
                for i, b in enumerate(self.slots):
                    index[b] = i
                self.slots = index
            self.slots[byte] = len(self.kids)
        else:
            self.kids, self.slots = [self.kids[i] if i != _NONE else None for i in self.slots], None
            self.kids[byte] = kid
            return
        self.kids.append(kid)

    def children(self) -> Iterator[Node]:
        return (kid for kid in self.kids if kid)


def _shared(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


class RadixTree:
    """Keys numbered in the order of their insertion; one may be the start of another."""

    def __init__(self) -> None:
        self.root: Node | None = None
        self.keys = 0

    def insert(self, key: bytes) -> None:
        number, self.keys = self.keys, self.keys + 1
        if self.root is None:
            self.root = Node(key, number, number)
            return
        above, byte, node, at = None, 0, self.root, 0
        while True:
            same = len(node.prefix) if key.startswith(node.prefix, at) else _shared(node.prefix, key[at:at + len(node.prefix)])
            at += same
            if same < len(node.prefix):  # the key leaves in the middle of the shared bytes
                split = Node(node.prefix[:same], -1, node.sample)
                split.place(node.prefix[same], node)
                node.prefix = node.prefix[same + 1:]
                if above is None:
                    self.root = split
                else:
                    above.place(byte, split)
                node = split
            if at == len(key):
                node.end = number
                return
            above, byte, at = node, key[at], at + 1
            node = above.child(byte)
            if node is None:
                above.place(byte, Node(key[at:], number, number))
                return

    def steps(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every start of a key that is a multiple of ``width`` bytes long, parents before children.

        Gives for each its parent (-1 for the root), its length in steps and a key below it, and for each key where it ends.
        """
        parents, depths, samples, ends = [], [], [], np.zeros(self.keys, np.int64)
        stack = [(self.root, -1, -1)] if self.root else []
        while stack:
            node, row, before = stack.pop()  # bytes up to the end of the node above
            end = before + 1 + len(node.prefix) if before >= 0 else len(node.prefix)
            for length in range(-(-(before + 1) // width) * width, end + 1, width):
                parents.append(row)
                depths.append(length // width)
                samples.append(node.sample)
                row = len(parents) - 1
            if node.end >= 0:
                ends[node.end] = row
            stack += [(kid, row, end) for kid in node.children()]
        return np.array(parents, np.int64), np.array(depths, np.int64), np.array(samples, np.int64), ends
