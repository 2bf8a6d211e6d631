"""An adaptive radix tree: byte strings by their common beginnings.

A node with few children lists them beside their bytes; a fuller one looks them
up in a table of 256. Nodes move to the next larger of four layouts as they
fill. Bytes on which no strings part are kept together on their node.
"""

from __future__ import annotations

from collections.abc import Iterator

#: How many children each layout holds.
LAYOUTS = (4, 16, 48, 256)


class Node:
    """A node with the bytes that lead to it from its parent, its children by their first byte, and the value stored here."""

    __slots__ = ("edge", "layout", "index", "children", "value")

    def __init__(self, edge: bytes, value=None):
        self.edge, self.value = edge, value
        self.layout, self.index, self.children = 4, bytearray(), []

    def _slot(self, byte: int) -> int:
        """Where the child of ``byte`` lies, or -1."""
        if self.layout <= 16:
            return self.index.find(byte)
        if self.layout == 48:
            return self.index[byte] - 1
        return byte if self.children[byte] is not None else -1

    def child(self, byte: int) -> Node | None:
        """The child whose edge begins with ``byte``."""
        slot = self._slot(byte)
        return None if slot < 0 else self.children[slot]

    def put(self, child: Node) -> None:
        """Add a child, or replace the one that begins with the same byte."""
        byte = child.edge[0]
        slot = self._slot(byte)
        if slot >= 0:
            self.children[slot] = child
            return
        if self.layout < 256 and len(self.children) == self.layout:
            self._grow()
        if self.layout <= 16:
            self.index.append(byte)
            self.children.append(child)
        elif self.layout == 48:
            self.children.append(child)
            self.index[byte] = len(self.children)
        else:
            self.children[byte] = child

    def _grow(self) -> None:
        below = self.children
        self.layout = LAYOUTS[LAYOUTS.index(self.layout) + 1]
        if self.layout == 48:
            table = bytearray(256)
            for slot, byte in enumerate(self.index, 1):
                table[byte] = slot
            self.index = table
        elif self.layout == 256:
            self.index, self.children = bytearray(), [None] * 256
            for child in below:
                self.children[child.edge[0]] = child

    def below(self) -> list[Node]:
        """The children in the order of their bytes."""
        return sorted((c for c in self.children if c is not None), key=lambda c: c.edge[0])


class RadixTree:
    """Values by byte strings; one string may begin another."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        """Store ``value`` under ``key``, in place of what was there."""
        above, node, at = None, self.root, 0
        while True:
            edge = node.edge
            if key.startswith(edge, at):
                at += len(edge)
                if at == len(key):
                    node.value = value
                    return
                above, node = node, node.child(key[at])
                if node is None:
                    above.put(Node(key[at:], value))
                    return
                continue
            shared = next(i for i, byte in enumerate(edge) if at + i == len(key) or byte != key[at + i])
            split = Node(edge[:shared])
            node.edge = edge[shared:]
            split.put(node)
            if at + shared == len(key):
                split.value = value
            else:
                split.put(Node(key[at + shared :], value))
            above.put(split)
            return

    def walk(self) -> Iterator[tuple[Node, bool]]:
        """Every node twice, on the way down (True) and after all below it (False), in the order of the strings."""
        open_ = [(self.root, True)]
        while open_:
            node, down = open_.pop()
            yield node, down
            if down:
                open_.append((node, False))
                open_ += [(child, True) for child in reversed(node.below())]
