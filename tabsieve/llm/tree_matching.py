"""Simple tree matching: the best alignment of two trees that keeps the order of their nodes.

Two nodes can be aligned if their tags are equal and their parents are aligned. Of all
such alignments the heaviest is taken, where equal subtrees weigh more than equal tags.
Trees are worked through by level, so their depth doesn't matter.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import Protocol

SHIFT = 16  # places that a node can move among its siblings, besides the difference in their number


class Node(Protocol):
    tag: str
    digest: int


def heaviest_chain(weights: dict[tuple[int, int], int]) -> tuple[int, list[tuple[int, int]]]:
    """The heaviest set of pairs ``(i, j)`` in which both numbers rise together, and its weight."""
    ends, totals, chains = [-1], [0], [None]  # the best chain for each last j that no shorter one outweighs
    for i, j in sorted(weights, key=lambda pair: (pair[0], -pair[1])):
        before = bisect_left(ends, j) - 1
        total, at = totals[before] + weights[i, j], before + 1
        if at < len(ends) and ends[at] == j and totals[at] >= total:
            continue
        stop = at
        while stop < len(ends) and totals[stop] <= total:
            stop += 1
        ends[at:stop], totals[at:stop], chains[at:stop] = [j], [total], [((i, j), chains[before])]
    pairs, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        pairs.append(pair)
    return totals[-1], pairs[::-1]


def aligned(a: Node, b: Node, children: Callable[[Node], Sequence[Node]]) -> list[tuple[Node, Node]]:
    """The aligned nodes of two trees from the top down; nothing below equal subtrees is listed."""
    levels = [[(a, b, {})]]
    while levels[-1]:
        below = []
        for x, y, found in levels[-1]:
            if x.digest == y.digest:
                continue
            left, right = children(x), children(y)
            reach = abs(len(left) - len(right)) + SHIFT
            for i, node in enumerate(left):
                for j in range(max(0, i - reach), min(len(right), i + reach + 1)):
                    if node.tag == right[j].tag:
                        found[i, j] = pair = (node, right[j], {})
                        below.append(pair)
        levels.append(below)

    weights, chosen = {}, {}
    for x, y, found in (pair for level in reversed(levels) for pair in level):
        weight, chosen[id(found)] = heaviest_chain({place: weights[id(pair[2])] for place, pair in found.items()})
        weights[id(found)] = 1 + weight + 2 * (x.digest == y.digest)

    pairs, waiting = [], [levels[0][0]]
    while waiting:
        x, y, found = waiting.pop()
        pairs.append((x, y))
        waiting += [found[place] for place in reversed(chosen[id(found)])]
    return pairs
