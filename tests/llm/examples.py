"""Test texts and text generators. All data, including the languages, insults and PII, is synthetic."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "sen", "ya", "no", "shi"],
    "ul": ["ul", "grö", "bach", "tz", "ei", "wen", "st", "ar"],
    "vo": ["vo", "ré", "lu", "qui", "eau", "ment", "on", "ri"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "12 34 ... !!",
    "İstanbul K ß Émile émile\xa0no break \x1c \x85 \x00",
    "日本語のテキスト 🙂🙂 emoji",
    "a a a a a a\na a a a a a\n\n \n\na a a a a a",
    "x" * 70_000,
    " ".join(f"w{i % 9_000}" for i in range(30_000)),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, language: str = "ka") -> str:
    """Generate text in a synthetic language, with a few sentences per line."""
    parts = []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        separator = ".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " "
        parts.append((word.capitalize() if i % 12 == 0 else word) + separator)
    return "".join(parts).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    tokens = words(text)
    for _ in range(n_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + rng.randint(0, 1)] = [f"new{rng.randrange(5)}"] * rng.randint(
            len(tokens) < 2, 1
        )
    return " ".join(tokens)


def insert_randomly(rng: random.Random, text: str, extra_words: list[str]) -> str:
    tokens = text.split(" ")
    for word in extra_words:
        tokens.insert(rng.randint(0, len(tokens)), word)
    return " ".join(tokens)


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: a navigation menu, all-caps text or symbol-heavy text."""
    tokens = words(generate_text(rng, n_words))
    return rng.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), "### ".join(tokens)]
    )


def make_edge_case_rows() -> list[tuple]:
    """Build `DOCUMENTS_SCHEMA` rows that include nulls in every column, a duplicate row and a duplicate ID."""
    rows = [
        (i, text, "ka", f"s{i % 3}", len(text or ""))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    null_id_rows = [(None, "no id at all", None, None, None), (None,) * 5]
    return [*rows, rows[3], (4, "the same id again", "ul", "s1", 17), *null_id_rows]
