"""Flare class expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank of a flare class by its first character (case-sensitive); anything else ranks 0.
CLASS_RANKS = {"X": 4, "M": 3, "C": 2, "B": 1, "A": 1}

# A flare class token: one of the letters A, B, C, M, X, then digits with at most one point.
CLASS_PATTERN = r"^[ABCMX][0-9]*\.?[0-9]*$"

# Class letters reported as themselves; others count as 'other'.
CLASS_LETTERS = ("A", "B", "C", "M", "X")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_rank(cls: Column | str) -> Column:
    """Rank of a class by its first character: X 4, M 3, C 2, B 1, A 1, else 0 (null too)."""
    first = F.substring(_col(cls), 1, 1)
    expr = F.lit(0)
    for letter, rank in sorted(CLASS_RANKS.items(), key=lambda kv: kv[1]):
        expr = F.when(first == letter, F.lit(rank)).otherwise(expr)
    return F.coalesce(expr, F.lit(0)).cast("int")


def class_letter(cls: Column | str) -> Column:
    """First character of the class when it is a known letter, otherwise 'other'."""
    first = F.substring(_col(cls), 1, 1)
    return F.when(first.isin(*CLASS_LETTERS), first).otherwise(F.lit("other"))


def is_class_token(token: Column) -> Column:
    return token.rlike(CLASS_PATTERN)


def first_class_token(tokens: Column | str, start: int = 4) -> Column:
    """First token from position ``start`` (0-based) on that looks like a flare class."""
    arr = _col(tokens)
    tail = F.slice(arr, start + 1, F.greatest(F.size(arr) - F.lit(start), F.lit(1)))
    tail = F.when(F.size(arr) > start, tail).otherwise(F.array().cast("array<string>"))
    return F.get(F.filter(tail, is_class_token), 0)


def fill_and_cast(value: Column | str) -> Column:
    """Missing becomes 0, then integer (long)."""
    return F.coalesce(_col(value), F.lit(0)).cast("long")
