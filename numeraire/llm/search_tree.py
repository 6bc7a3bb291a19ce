"""An ordered set backed by an AVL tree."""

from __future__ import annotations

from typing import NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: tuple
    right: _Node | None
    height: int


class SearchTree:
    """An ordered set of distinct tuples with O(log n) operations."""

    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: tuple) -> None:
        self._root = _insert(self._root, key)

    def remove(self, key: tuple) -> None:
        self._root = _delete(self._root, key)

    def ceiling(self, lower_bound: tuple) -> tuple | None:
        """Return the smallest key greater than or equal to ``lower_bound``, or ``None`` if there is none."""
        node, result = self._root, None
        while node:
            node, result = (
                (node.left, node.key)
                if node.key >= lower_bound
                else (node.right, result)
            )
        return result

    def greatest(self) -> tuple:
        return _max_key(self._root)


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _max_key(node: _Node) -> tuple:
    return _max_key(node.right) if node.right else node.key


def _make_node(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    """Build a balanced node from two subtrees whose heights differ by at most two, rotating if needed."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(left.left) >= _height(inner):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(left.left, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(right.right) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, right.right),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: tuple) -> _Node:
    if not node:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _delete(node: _Node, key: tuple) -> _Node | None:
    if key < node.key:
        return _rebalance(_delete(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _delete(node.right, key))
    if not node.left:
        return node.right
    predecessor = _max_key(node.left)
    return _rebalance(_delete(node.left, predecessor), predecessor, node.right)
