"""In-memory union-find for the connected components of a bounded number of edges."""

from collections.abc import Iterable


def find_component_roots(edges: Iterable[tuple]) -> dict:
    """Map each node to its root, the smallest node in its component. Roots are omitted as keys."""
    parents = {}

    def find_root(node):
        while node in parents:
            parent = parents[node]
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
