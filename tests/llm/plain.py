"""Plain single-process versions of the operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def kept_lines(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACES).translate(UPPER)].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        keys = [line.strip(SPACES).translate(UPPER) for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < 10 or min(holders[key]) == doc]
        out[doc] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    return out


def base_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, order of kind, kind, end), sorted."""
    text, out = text or "", []

    def luhn(digits: str) -> bool:
        worth = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(w - 9 * (w > 9) for w in worth) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    for rank, (kind, pattern, valid) in enumerate(kinds):
        out += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if valid(m.group())]
    return sorted(out)


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall((text or "").translate(UPPER))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def near_duplicate_groups(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {doc: shingle_set(text) for doc, text in docs}
    parent = {doc: doc for doc in sets}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    where = defaultdict(list)
    for doc, own in sets.items():
        for shingle in own:
            where[shingle].append(doc)
    for doc, own in sorted(sets.items()):
        shared = defaultdict(int)
        for shingle in own:
            for other in where[shingle]:
                if other < doc:
                    shared[other] += 1
        for other, n in shared.items():
            if 100 * n >= 75 * (len(own) + len(sets[other]) - n):
                a, b = sorted((root(doc), root(other)))
                parent[b] = a
    return {doc: (len(own), root(doc)) for doc, own in sets.items()}


def quality(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    repeated = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def top_matches(vectors: dict[int, list[int]], queries: list[int], k: int) -> list[tuple[int, int, int, int]]:
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return out


def crc32(text: str | None) -> int:
    return zlib.crc32((text or "").encode())
