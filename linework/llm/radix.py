"""An adaptive radix tree over byte strings that are made of fixed-width ids."""

from __future__ import annotations

from collections.abc import Iterator

#: Children that the node layouts hold.
SMALL, MIDDLE, LARGE = 16, 48, 256


class Node:
    """A node with a compressed ``path`` before it and as much room as its children need.

    Up to 16 children, ``keys`` lists their first bytes.  Up to 48, it has a slot number for
    each of the 256 bytes.  Beyond that, ``children`` itself has a place for each byte.
    """

    __slots__ = ("path", "keys", "children", "values")

    def __init__(self, path: bytes):
        self.path = path
        self.keys: bytearray | None = bytearray()
        self.children: list[Node | None] = []
        self.values: list = []

    def _slot(self, byte: int) -> int:
        """Place of the child for ``byte`` in ``children``, or -1."""
        if self.keys is None:
            return byte if self.children[byte] else -1
        if len(self.keys) <= SMALL:
            return self.keys.find(byte)
        return self.keys[byte] - 1

    def child(self, byte: int) -> Node | None:
        slot = self._slot(byte)
        return self.children[slot] if slot >= 0 else None

    def put(self, byte: int, child: Node) -> None:
        """Set the child for ``byte``; a full layout grows into the next one."""
        slot = self._slot(byte)
        if slot >= 0:
            self.children[slot] = child
            return
        if self.keys is not None and len(self.keys) == SMALL:
            slots = bytearray(LARGE)
            for number, key in enumerate(self.keys):
                slots[key] = number + 1
            self.keys = slots
        elif self.keys is not None and len(self.children) == MIDDLE:
            self.children = [self.children[s - 1] if s else None for s in self.keys]
            self.keys = None
        if self.keys is None:
            self.children[byte] = child
            return
        self.children.append(child)
        if len(self.keys) < SMALL:
            self.keys.append(byte)
        else:
            self.keys[byte] = len(self.children)

    def ordered(self) -> Iterator[Node]:
        """The children by their first byte."""
        if self.keys is None:
            yield from filter(None, self.children)
        elif len(self.keys) <= SMALL:
            yield from (self.children[i] for i in sorted(range(len(self.keys)), key=self.keys.__getitem__))
        else:
            yield from (self.children[s - 1] for s in self.keys if s)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two byte strings."""
    if a == b[: len(a)]:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


class RadixTree:
    """Values under byte strings; a string may begin another one."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.child(key[at])
            if child is None:
                child = Node(key[at:])
                node.put(key[at], child)
                node = child
                break
            same = _shared(child.path, key[at : at + len(child.path)])
            if same < len(child.path):
                fork = Node(child.path[:same])
                child.path = child.path[same:]
                fork.put(child.path[0], child)
                node.put(key[at], fork)
                child = fork
            node, at = child, at + same
        node.values.append(value)
