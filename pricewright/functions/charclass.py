"""Java-regex character classes that follow Python's Unicode rules.

The cleaning rules treat "whitespace" and "digit" the way Python's ``str``
methods do.  Java's ``\\s`` and ``\\p{Nd}`` disagree with them on dozens of
code points, so the classes are generated here from ``str.isspace`` and
``str.isdigit`` and written as explicit ``\\x{...}`` ranges, which both the JVM
regex engine and RE2 read.
"""

from __future__ import annotations

from functools import lru_cache


def _ranges(predicate) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    start = prev = None
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if predicate(chr(cp)):
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                out.append((start, prev))
                start = prev = cp
    if start is not None:
        out.append((start, prev))
    return out


def _class_body(ranges: list[tuple[int, int]]) -> str:
    parts = []
    for lo, hi in ranges:
        if lo == hi:
            parts.append(f"\\x{{{lo:X}}}")
        else:
            parts.append(f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


@lru_cache(maxsize=None)
def whitespace_body() -> str:
    """Inside of a class matching exactly the characters where ``str.isspace`` is true."""
    return _class_body(_ranges(str.isspace))


@lru_cache(maxsize=None)
def digit_class() -> str:
    """A class matching exactly the characters where ``str.isdigit`` is true."""
    return "[" + _class_body(_ranges(str.isdigit)) + "]"


@lru_cache(maxsize=None)
def separator_run() -> str:
    """One or more whitespace characters or any of ``: [ ] " { } 【 】``."""
    return "[:\\[\\]\"{}【】" + whitespace_body() + "]+"


# Bracket and quote marks that the cleaner treats like whitespace.
SEPARATOR_MARKS = ':[]"{}【】'


def _chars(predicate) -> str:
    return "".join(chr(cp) for lo, hi in _ranges(predicate) for cp in range(lo, hi + 1))


@lru_cache(maxsize=None)
def whitespace_chars() -> str:
    """Every character where ``str.isspace`` is true."""
    return _chars(str.isspace)


@lru_cache(maxsize=None)
def digit_chars() -> str:
    """Every character where ``str.isdigit`` is true."""
    return _chars(str.isdigit)
