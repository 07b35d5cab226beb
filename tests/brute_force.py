"""Pure Python reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


def clean(text: str | None) -> str | None:
    single_line = " ".join((text or "").splitlines())
    return None if single_line in ("", "None", "NaT", "nan") else single_line


def find_connected_components(edges: Iterable[tuple]) -> list[tuple]:
    """Return each member with its component's minimum member and size, using BFS over (member, value) edges."""
    values_by_member = defaultdict(set)
    members_by_value = defaultdict(set)
    for member, value in edges:
        if member is not None:
            values_by_member[member] |= {value} - {None}
            members_by_value[value].add(member)
    rows, unvisited = [], set(values_by_member)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for value in values_by_member[member]
                for other in members_by_value.pop(value, ())
            } & unvisited
            unvisited -= neighbors
            component.extend(neighbors)
        component_id = min(component)
        rows += [(member, component_id, len(component)) for member in component]
    return rows
