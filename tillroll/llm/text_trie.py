"""A compressed trie of whole texts that keeps the smallest value given for each."""

from __future__ import annotations

from collections.abc import Iterator

# what a text costs in memory beside its own bytes
NODE_BYTES = 300


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``label`` and ``text`` from ``at`` on begin with in common."""
    low, high = 0, min(len(label), len(text) - at)
    if label[:high] == text[at:at + high]:
        return high
    high -= 1
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes, least=None):
        self.label, self.children, self.least = label, {}, least


class TextTrie:
    """Every edge holds a run of bytes, so texts that begin alike share that beginning's memory.

    ``size`` is the memory that the distinct texts would take one by one.
    """

    def __init__(self):
        self.root, self.size = _Node(b""), 0

    def add(self, text: bytes, value) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
            shared = _shared(child.label, text, at)
            if shared < len(child.label):  # the texts part within this edge
                upper = node.children[text[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + shared
        if node.least is None:
            self.size += len(text) + NODE_BYTES
            node.least = value
        else:
            node.least = min(node.least, value)

    def items(self) -> Iterator[tuple[bytes, object]]:
        """Each text and its smallest value."""
        waiting = [(b"", self.root)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.least is not None:
                yield text, node.least
            waiting += [(text, child) for child in node.children.values()]

    def values(self) -> Iterator[object]:
        """The smallest value of each text, without putting the texts together."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if node.least is not None:
                yield node.least
            waiting += node.children.values()
