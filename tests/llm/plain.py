"""Plain-Python versions of operators, for comparison."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256


def hexed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_trie(said):
    """All nodes over ``{conversation: its turns as (role, text)}``."""
    members = defaultdict(list)
    for c, path in said.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (
            (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0)
        ends = sorted(c for c in members[path] if said[c] == path)
        out.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                    len(below), leaves[path], saved[path], hexed(",".join(map(str, ends)))))
    return sorted(out, key=str)


def plain_tree(leaves):
    """Root of a list of digests, and the neighbours on each leaf's way up with their side."""
    level, paths, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            if other < len(level):
                paths[i].append((other < place, level[other]))
            else:
                paths[i].append(None)
            at[i] = place // 2
        level = [hexed(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths
