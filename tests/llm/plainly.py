"""Brute-force reference implementations shared across tests."""

from collections.abc import Iterable, Sequence


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def edit_distance(left: Sequence, right: Sequence) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        curr_row = [i]
        for j, right_item in enumerate(right):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def word_ngrams(words: Sequence, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
