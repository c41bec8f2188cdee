"""A Patricia trie over byte strings, and a memory-bounded variant that spills subtrees to a file."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import cloudpickle

from scoremill.llm.storage import resolve_filesystem

_BYTES_PER_KEY, _BYTES_PER_VALUE = 500, 400


class Node:
    """A trie node with its incoming edge ``label``. ``weight`` estimates subtree size in bytes."""

    __slots__ = ("label", "children", "value", "weight", "segments")

    def __init__(self, label: bytes, weight: int = 0):
        self.label, self.weight = label, weight
        self.children: dict[int, Node] = {}
        self.value = None
        self.segments: tuple[tuple[int, int], ...] = ()

    def walk(
        self, prefix: bytes = b"", into_spilled: bool = True
    ) -> Iterator[tuple[bytes, "Node"]]:
        """Traverse the subtree depth-first, yielding ``(key, node)`` pairs."""
        stack = [(prefix, self)]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if into_spilled or not node.segments:
                stack.extend((key, child) for child in node.children.values())
            yield key, node


class RadixTrie:
    """A trie that compresses single-child chains into one edge, so a key adds at most two nodes."""

    def __init__(self):
        self.root = Node(b"")

    def terminal(self, key: bytes, extra_weight: int = 0) -> Node:
        """Get or create the terminal node for ``key``. A new node has the value ``None``."""
        path, offset = [self.root], 0
        while offset < len(key):
            siblings = path[-1].children
            node = siblings.get(key[offset])
            if node is None:
                node = Node(key[offset:])
                extra_weight += len(node.label)
            elif not key.startswith(node.label, offset):
                node = _split_node(
                    node, _common_prefix_length(node.label, key[offset:])
                )
            siblings[key[offset]] = node
            path.append(node)
            offset += len(node.label)
        extra_weight += _BYTES_PER_KEY * (path[-1].value is None)
        for node in path:
            node.weight += extra_weight
        return path[-1]

    def items(self) -> Iterator[tuple[bytes, object]]:
        """Iterate over all ``(key, value)`` pairs."""
        return (
            (key, node.value)
            for key, node in self.root.walk()
            if node.value is not None
        )


class SpillingTrie:
    """A trie that aggregates values by key within an approximate budget of ``memory_bytes``.

    When over budget, it spills a large subtree to a file in ``folder`` and replaces it with a stub.
    On drain, each stub's segments are read back into a separate trie.
    """

    def __init__(self, combine: Callable, memory_bytes: int, folder: str):
        self.combine = combine
        self.memory_bytes = memory_bytes
        self.folder = folder
        self.trie = RadixTrie()
        self.store = self.path = self.sink = None

    def add(self, key: bytes, value: object) -> None:
        """Insert a key, or combine ``value`` with the key's existing value."""
        # Length-prefixed keys are prefix-free, so every value is in a leaf and can be spilled.
        self._insert(len(key).to_bytes(4) + key, value)

    def drain(self) -> Iterator:
        """Yield each distinct key's combined value, emptying the trie and deleting its spill file."""
        stubs = []
        for key, node in self.trie.root.walk(into_spilled=False):
            if node.segments:
                self._spill(key[: -len(node.label)], node)
                stubs.append(node.segments)
            elif node.value is not None:
                yield node.value
        self.trie = RadixTrie()
        if stubs:
            self.sink.close()
            try:
                yield from self._read_back(stubs)
            finally:
                self.store.delete_file(self.path)

    def _insert(self, key: bytes, value: object) -> None:
        node = self.trie.terminal(key, _BYTES_PER_VALUE)
        node.value = value if node.value is None else self.combine(node.value, value)
        if self.trie.root.weight > self.memory_bytes:
            self._spill_heavy_subtree()

    def _read_back(self, stubs: list[tuple]) -> Iterator:
        with self.store.open_input_file(self.path) as spill_file:
            for segments in stubs:
                subtree = SpillingTrie(self.combine, self.memory_bytes, self.folder)
                for offset, size in segments:
                    for key, value in cloudpickle.loads(
                        spill_file.read_at(size, offset)
                    ):
                        subtree._insert(key, value)
                yield from subtree.drain()

    def _spill_heavy_subtree(self) -> None:
        path = [self.trie.root]
        half_weight = self.trie.root.weight / 2
        while path[-1].children and path[-1].weight > half_weight:
            path.append(max(path[-1].children.values(), key=lambda child: child.weight))
        *ancestors, subtree = path
        # Don't spill a subtree that contains every key: it would be no smaller when read back.
        if any(len(node.children) > 1 for node in ancestors):
            for node in ancestors:
                node.weight -= subtree.weight
            self._spill(b"".join(node.label for node in ancestors), subtree)

    def _spill(self, prefix: bytes, root: Node) -> None:
        nodes = list(root.walk(prefix))
        segments = [segment for _, node in nodes for segment in node.segments]
        if entries := [
            (key, node.value) for key, node in nodes if node.value is not None
        ]:
            if self.sink is None:
                self.store, spill_dir = resolve_filesystem(self.folder)
                self.store.create_dir(spill_dir)
                self.path = f"{spill_dir}/{uuid.uuid4().hex}"
                self.sink = self.store.open_output_stream(self.path)
            segments.append(
                (self.sink.tell(), self.sink.write(cloudpickle.dumps(entries)))
            )
        root.label, root.children, root.value, root.weight = root.label[:1], {}, None, 0
        root.segments = tuple(segments)


def _split_node(node: Node, length: int) -> Node:
    parent = Node(node.label[:length], node.weight)
    node.label, node.weight = node.label[length:], node.weight - length
    parent.children[node.label[0]] = node
    return parent


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    differs = np.frombuffer(left, np.uint8, size) != np.frombuffer(
        right, np.uint8, size
    )
    first_mismatch = int(differs.argmax())
    return first_mismatch if differs[first_mismatch] else size
