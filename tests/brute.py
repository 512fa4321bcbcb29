"""Brute-force definitions the Spark operators are checked against."""

from __future__ import annotations


def dominates(b, a) -> bool:
    """``b`` dominates ``a``: no worse on every axis, better on one."""
    return all(x <= y for x, y in zip(b, a)) and any(x < y for x, y in zip(b, a))


def skyline_of(points) -> set:
    pts = set(map(tuple, points))
    return {a for a in pts if not any(dominates(b, a) for b in pts)}


def skyline_by_key(rows) -> set:
    """Rows are ``(key, point)``; returns ``{(key, point)}`` per-key skylines."""
    groups: dict = {}
    for k, p in rows:
        groups.setdefault(k, []).append(tuple(p))
    return {(k, p) for k, pts in groups.items() for p in skyline_of(pts)}


def progressive(points) -> list:
    """Points in arrival order that no earlier point dominates (duplicates kept)."""
    out = []
    for i, a in enumerate(points):
        if not any(dominates(b, a) for b in points[:i]):
            out.append(tuple(a))
    return out
