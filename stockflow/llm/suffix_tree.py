"""Longest common extension queries on a single sequence, using a suffix tree.

The tree is built in linear time (Ukkonen, 1995). The length of the longest common prefix of two
suffixes is the string depth of their leaves' lowest common ancestor. That ancestor is the shallowest
node an Euler tour visits between the two leaves, so a range minimum query on a sparse table finds
it in constant time (Bender and Farach-Colton, 2000).
"""

import numpy as np

# Sentinel that terminates the sequence so that each suffix has its own leaf. It sorts before all symbols.
_END = -1
_ROOT = 0


class SuffixTree:
    """A suffix tree over a list of non-negative integers, including the empty suffix.

    ``order`` maps each suffix's start index to its position in the Euler tour. Children are visited
    in order of their first symbol, so these positions follow the lexicographic order of the suffixes.
    """

    def __init__(self, symbols: list[int]):
        leaf_positions, depths = _euler_tour(
            *_build_tree([*symbols, _END]), len(symbols) + 1
        )
        self.order = np.array(leaf_positions)
        self._minima = np.empty((len(depths).bit_length(), len(depths)), np.int32)
        self._minima[0] = depths
        for level, (current_row, next_row) in enumerate(
            zip(self._minima, self._minima[1:])
        ):
            np.minimum(
                current_row[: -(1 << level)],
                current_row[1 << level :],
                out=next_row[: -(1 << level)],
            )

    def common_lengths(
        self, starts: np.ndarray, other_starts: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length of each pair of suffixes. Paired starts must differ."""
        positions = self.order[starts]
        other_positions = self.order[other_starts]
        left = np.minimum(positions, other_positions) + 1
        right = np.maximum(positions, other_positions) + 1
        level = np.frexp(right - left)[1] - 1
        return np.minimum(
            self._minima[level, left], self._minima[level, right - (1 << level)]
        )


def _build_tree(symbols: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Return each internal node's children, keyed by first symbol, and its string depth.

    A suffix's leaf is encoded as ``~start``. During construction, ``start`` is the index of the longest
    suffix that has no leaf yet, and the active ``node`` lies on its path. An internal node's path label
    is the ``depths[node]`` symbols starting at ``label_starts[node]``, and ``suffix_links[node]`` is the
    node with the same label minus its first symbol.
    """
    children = [{}]
    depths = [0]
    label_starts = [0]
    suffix_links = [_ROOT]
    node, start = _ROOT, 0
    for end, symbol in enumerate(symbols):
        unlinked_node = None
        while start <= end:
            edges = children[node]
            position = start + depths[node]
            if position == end:
                if unlinked_node:
                    suffix_links[unlinked_node], unlinked_node = node, None
                if symbol in edges:
                    break
                edges[symbol] = ~start
            else:
                child = edges[symbols[position]]
                if child < 0:
                    label_start = ~child
                elif start + depths[child] <= end:
                    node = child
                    continue
                else:
                    label_start = label_starts[child]
                edge_symbol = symbols[label_start + end - start]
                if edge_symbol == symbol:
                    break
                edges[symbols[position]] = split_node = len(depths)
                children.append({edge_symbol: child, symbol: ~start})
                depths.append(end - start)
                label_starts.append(label_start)
                suffix_links.append(_ROOT)
                if unlinked_node:
                    suffix_links[unlinked_node] = split_node
                unlinked_node = split_node
            start += 1
            node = suffix_links[node]
    return children, depths


def _euler_tour(
    children: list[dict[int, int]], depths: list[int], leaf_count: int
) -> tuple[list[int], list[int]]:
    """Return each leaf's position in the tour, and the parent's depth for each edge traversed.

    Upward steps are omitted: between two leaves, the tour always descends from their lowest common ancestor.
    """
    leaf_positions, tour_depths = [0] * leaf_count, []
    stack = []
    depth = 0
    remaining_children = _sorted_children(children[_ROOT])
    while True:
        for child in remaining_children:
            if child < 0:
                leaf_positions[~child] = len(tour_depths)
                tour_depths.append(depth)
            else:
                tour_depths.append(depth)
                stack.append((depth, remaining_children))
                depth = depths[child]
                remaining_children = _sorted_children(children[child])
                break
        else:
            if not stack:
                return leaf_positions, tour_depths
            depth, remaining_children = stack.pop()


def _sorted_children(edges: dict[int, int]) -> map:
    return map(edges.get, sorted(edges))
