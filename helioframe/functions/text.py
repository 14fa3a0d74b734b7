"""Text helpers for the flare-report lines and archive paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when report lines are trimmed and split: the ASCII
# controls tab, line feed, vertical tab, form feed, carriage return and the separators
# 0x1C-0x1F, the space, next line (0x85), no-break space (0xA0), ogham space mark (0x1680),
# the en quad to hair space range (0x2000-0x200A), line and paragraph separators
# (0x2028, 0x2029), narrow no-break space (0x202F), medium mathematical space (0x205F) and
# ideographic space (0x3000).
WHITESPACE_CLASS = (r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

# An integer as Python's int() reads it from a token: optional sign, ASCII digits, single
# underscores allowed between digits.
INTEGER_PATTERN = r"^[+-]?[0-9](_?[0-9])*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_line(line: Column | str) -> Column:
    """Strip white space (no-break spaces included) from both ends of a line."""
    return F.regexp_replace(_col(line), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def tokenize_line(line: Column | str) -> Column:
    """Split a line on runs of white space, no-break spaces included."""
    return F.regexp_extract_all(_col(line), F.lit(f"[^{WHITESPACE_CLASS}]+"), F.lit(0))


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def first_four_digits(name: Column | str) -> Column:
    """First run of four consecutive digits in a name, as an integer; null when absent."""
    run = F.regexp_extract(_col(name), r"([0-9]{4})", 1)
    return F.when(run != "", run.cast("int"))


def parse_integer(token: Column) -> Column:
    """Integer value of a token written as Python's int() accepts it, else null."""
    clean = F.regexp_replace(token, "_", "")
    return F.when(token.rlike(INTEGER_PATTERN), clean.try_cast("long"))


def has_excluded_part(path: Column | str, parts: tuple[str, ...]) -> Column:
    """True when the lowercased path contains any of ``parts``."""
    lowered = F.lower(_col(path))
    cond = F.lit(False)
    for part in parts:
        cond = cond | lowered.contains(part)
    return cond
