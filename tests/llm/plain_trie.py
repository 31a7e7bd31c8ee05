"""The prefix trie of conversations, built in memory node by node."""

from __future__ import annotations

import hashlib


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Rows of the trie of ``conversations`` (id to turns), in the operator's column order."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        parents = {m[:-1] for m in below if m}
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(m) == len(node) + 1 for m in below), sum(m not in parents for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
            hashlib.sha256(ends.encode()).hexdigest()))
    return rows
