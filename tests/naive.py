"""Brute-force reference implementations in plain Python."""

from __future__ import annotations

import bz2
import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

MARKER = "---END.OF.DOCUMENT---"
WEIGHTS: list[Callable[[int], float]] = [
    lambda d: 1,
    lambda d: 1 + 1 / d,
    lambda d: 1 + math.sqrt(d),
]


def words(text: str | None) -> list[str]:
    return [word.lower() for word in re.findall(r"\w+", text or "", re.ASCII)]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def distances(text: str | None, target: str) -> list[tuple[int, str, int | None]]:
    tokens = list(enumerate(words(text)))
    target_positions = [pos for pos, word in tokens if word == target]
    return [
        (pos, word, min((abs(pos - p) for p in target_positions), default=None))
        for pos, word in tokens
        if word != target
    ]


def score(weight_sum: float, occurrences: int) -> float:
    return weight_sum * math.log(weight_sum) ** 3 / occurrences if weight_sum else 0.0


def scored(
    texts: Iterable[str | None], target: str, function_id: int = 0
) -> list[tuple[str, float, int, float]]:
    """Return a (word, weight sum, occurrences, score) row for each non-target word."""
    weights = defaultdict(list)
    for text in texts:
        for _, word, distance in distances(text, target):
            weights[word].append(WEIGHTS[function_id](distance) if distance else 0)
    return [
        (word, float(sum(values)), len(values), score(sum(values), len(values)))
        for word, values in weights.items()
    ]


def ranking(
    texts: Iterable[str | None], target: str, function_id: int = 0, k: int = 100
) -> list[tuple[int, str, float]]:
    top_k = sorted(
        scored(texts, target, function_id), key=lambda row: (-round(row[3], 6), row[0])
    )[:k]
    return [(rank, row[0], row[3]) for rank, row in enumerate(top_k, start=1)]


def pair_counts(texts: Iterable[str | None], window: int) -> Counter:
    counts = Counter()
    for tokens in map(words, texts):
        for distance in range(1, window + 1):
            counts.update(
                (min(pair), max(pair))
                for pair in zip(tokens, tokens[distance:])
                if pair[0] != pair[1]
            )
    return counts


def decode_file_lines(path: str, content: bytes | None) -> list[str] | str:
    """Return the file's decoded lines, or the status `skipped` or `damaged` if it cannot be imported."""
    name = path.split("/")[-1]
    if content is None or not (name.endswith(".bz2") or ".txt" in name):
        return "skipped"
    if name.endswith(".bz2"):
        try:
            content = bz2.decompress(content or b"B")
        except (OSError, ValueError):
            return "damaged"
    return [line.decode("ascii", "replace") for line in content.splitlines()]


def imported(
    files: Iterable[tuple[str, bytes | None]],
) -> list[tuple[str, int, str, str]]:
    """Split files into documents and return (path, document number, id, text) rows."""
    rows = []
    for path, content in files:
        if isinstance(lines := decode_file_lines(path, content), list):
            *terminated, tail = "".join(
                "\n" if line.startswith(MARKER) else f"{line} " for line in lines
            ).split("\n")
            texts = terminated + [tail] * (len(tail.encode()) > 5)
            rows += [
                (path, number, f"post_{md5(text)}", text)
                for number, text in enumerate(texts)
            ]
    return rows


def get_latest_versions(
    files: Iterable[tuple], changes: Iterable[tuple]
) -> dict[str, tuple[float, bytes | None]]:
    """Return the change id and content of each path's latest version across the raw files and the change feed."""
    versions = [
        (modified, -math.inf, path, content) for path, content, modified in files
    ]
    versions += [
        (modified, change_id, path, content)
        for change_id, path, content, modified, _ in changes
    ]
    return {
        path: (change_id, content)
        for _, change_id, path, content in sorted(versions, key=lambda v: v[:2])
    }
