"""Dominance as Spark column expressions.

``b`` dominates ``a`` when ``b`` is no worse on every dimension and strictly
better on at least one.  The expressions are plain comparisons, so they stay
inside whole-stage code generation and can serve as join conditions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefixed(prefix: str, names: Sequence[str]) -> list[str]:
    return [f"{prefix}{n}" for n in names]


def dominates(better: Sequence[Column], worse: Sequence[Column]) -> Column:
    """``better`` dominates ``worse`` (smaller is better on every axis)."""
    if not better or len(better) != len(worse):
        raise ValueError("dominance needs the same non-zero number of dimensions on both sides")
    le = None
    lt = None
    for b, a in zip(better, worse):
        le = (b <= a) if le is None else (le & (b <= a))
        lt = (b < a) if lt is None else (lt | (b < a))
    return le & lt


def dominates_cols(better_prefix: str, worse_prefix: str, dims: Sequence[str]) -> Column:
    """Dominance between two sets of columns told apart by name prefixes."""
    return dominates(
        [F.col(c) for c in prefixed(better_prefix, dims)],
        [F.col(c) for c in prefixed(worse_prefix, dims)],
    )


def keys_match(left_prefix: str, right_prefix: str, keys: Sequence[str]) -> Column | None:
    """Null-safe equality of grouping keys, so a null key is its own group."""
    cond = None
    for k in keys:
        e = F.col(f"{left_prefix}{k}").eqNullSafe(F.col(f"{right_prefix}{k}"))
        cond = e if cond is None else cond & e
    return cond
