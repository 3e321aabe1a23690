"""Plain-Python versions of the text and topic rules, used as brute-force expectations."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq

_SEP = re.compile(r"[^A-Za-z0-9_]+")
_WORD = re.compile(r"[A-Za-z0-9_]")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = tuple(sorted(r.items()))
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def tokens(line: str | None) -> list[str]:
    """Java String.split semantics on runs of non-word characters, after lower-casing."""
    if line is None:
        return []
    low = line.lower()
    if low == "":
        return [""]
    if not _WORD.search(low):
        return []
    parts = _SEP.split(low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(b: bytes | None) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def running_counts(items: list[tuple]) -> list[tuple]:
    """items: (sort_key, ident, word) -> (ident, word, running count)."""
    seen: Counter = Counter()
    out = []
    for _, ident, w in sorted(items, key=lambda x: x[0]):
        seen[w] += 1
        out.append((ident, w, seen[w]))
    return out
