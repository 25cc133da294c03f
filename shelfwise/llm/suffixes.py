"""Suffix arrays in linear time by grouping suffixes under their longest Lyndon prefix."""

from __future__ import annotations

from collections import Counter, defaultdict


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order.

    Suffixes start out grouped by their first byte. Groups are visited from the greatest down. When a group is
    visited its prefix is final, and it is appended to the prefix of whatever stands before its
    members: the nearest earlier suffix of a smaller group, found by following the pointers of greater ones. Those
    suffixes move up into groups of their own, by how often the prefix follows. In the end every suffix
    is grouped by its longest Lyndon prefix, and one pass from the smallest suffix emits each group in order: a
    suffix takes its turn when the suffix behind its prefix has been emitted.
    """
    n = len(text)
    members: dict[int, list[int]] = {}
    by_byte: dict[int, list[int]] = defaultdict(list)
    for i, c in enumerate(text):
        by_byte[c].append(i)
    group, size, ends_at, first = [0] * n, {}, {}, 0
    for c in sorted(by_byte):
        own = by_byte[c]
        members[first], size[first], ends_at[first + len(own) - 1] = own, len(own), first
        for i in own:
            group[i] = first
        first += len(own)
    before = [-1] * n
    end = n - 1
    while end >= 0:
        current = ends_at[end]
        followed: Counter[int] = Counter()
        for i in members.pop(current):
            if group[i] == current:
                j = i - 1
                while j >= 0 and group[j] >= current:
                    j = before[j]
                before[i] = j
                if j >= 0:
                    followed[j] += 1
        end = current - 1
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in followed.items():
            moved[group[j], times].append(j)
        for (old, _), own in sorted(moved.items(), key=lambda x: -x[0][1]) if len(moved) > 1 else moved.items():
            left = size[old] - len(own)
            if left:
                new = old + left
                ends_at[new + len(own) - 1], ends_at[new - 1] = new, old
                members[new], size[new], size[old] = sorted(own), len(own), left
                for j in own:
                    group[j] = new
    order, emitted, free = [0] * n, [False] * n, list(range(n))
    for k in range(-1, n):
        j = (order[k] if k >= 0 else n) - 1
        while j >= 0 and not emitted[j]:
            order[free[group[j]]] = j
            free[group[j]] += 1
            emitted[j] = True
            j = before[j]
    return order
