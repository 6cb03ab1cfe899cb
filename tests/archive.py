"""A small test archive of edge-case rows. All data, including the corrupted files, is synthetic."""

from __future__ import annotations

import bz2
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.naive import MARKER, md5
from wordkin.sources.tables import SCHEMAS

START = datetime(2005, 12, 26, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def encode_with_markers(text: str, encoding: str = "utf-8") -> bytes:
    return text.replace("<M>", MARKER).encode(encoding)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ?! -- ",
    "capital",
    "CAPITAL Capital capital city city capital, city",
    "capitals capital_ 9capital écapital's x capital-gains",
    "\u212aelvin \u0130stanbul café don't \ufffd jury\njury\tnull 007 1e5 NaN",
    "freedom freedom freedom freedom a b freedom freedom c d e f g",
    f"monument {'long' * 600} landmark \U0001f642 with\r\nde",
    "the the the x y",
]

_BASIC = encode_with_markers("a b\nc\n<M>\nhello\n")
_PROSE = encode_with_markers(
    "freedom of the capital\nof the land\n<M>\n" * 3 + "the jury of freedom\n"
)

RAW_FILES = {
    "basic.txt": _BASIC,
    "z.bz2": bz2.compress(_BASIC),
    "two-streams.bz2": bz2.compress(_PROSE[:50])
    + bz2.compress(b"")
    + bz2.compress(_PROSE[50:]),
    "prefix.txt": encode_with_markers(
        "a\n<M> junk\nx <M>\n <M>\n---end.of.document---"
    ),
    "empty.txt": encode_with_markers("<M>\n<M>\nabcd\n"),
    "eol.txt": encode_with_markers("a\r\nb\rc\n\n<M>\r\nd\x0ce\u2028f\x85g\r\r\n\r"),
    "dup.txt": encode_with_markers("x y\n<M>\nx y\n<M>"),
    "bom.txt": encode_with_markers("\ufeff<M>\ncafé\x00\n"),
    "latin.txt2": encode_with_markers("éé", "latin-1"),
    "sub/n.txt.bak": b"nested",
    "sub/deep/er/basic.txt": _PROSE,
    "_hidden/.dot.txt": _PROSE,
    "odd [name], 50% *:#?é.txt.gz": _PROSE,
    "skip.md": _PROSE,
    "UPPER.TXT": _PROSE,
    "folder.txt/list.log": _PROSE,
    "zero.txt": b"",
    "nothing.bz2": bz2.compress(b""),
    "bad/zero.bz2": b"",
    "bad/plain.txt.bz2": _PROSE,
    "bad/cut.bz2": bz2.compress(_PROSE)[:-3],
}

FILE_CHANGES = [
    (7, "basic.txt", encode_with_markers("capital city\n<M>\n"), day(1), day(2)),
    (7, "basic.txt", encode_with_markers("capital city\n<M>\n"), day(1), day(2)),
    (9, "basic.txt", b"older than the winner", day(0.5), day(9)),
    (1, "dup.txt", b"same instant as the snapshot", day(0), day(1)),
    (2, "eol.txt", b"older than the snapshot", day(-1), day(3)),
    (3, "sub/deep/er/basic.txt", None, day(1), day(4)),
    (4, "never-seen.txt", None, day(1), day(5)),
    (5, "z.bz2", b"now damaged", day(1), day(6)),
    (6, "bad/cut.bz2", bz2.compress(_PROSE), day(1), day(7)),
    (-8, "new.txt", b"loses the tie", day(2), day(8)),
    (8, "new.txt", b"capital wins the tie", day(2), day(2.5)),
    (10, "gone.txt", b"written first", day(1), day(11)),
    (11, "gone.txt", None, day(2), day(10)),
]


def _make_posts(rng: random.Random) -> list[tuple]:
    vocabulary = (
        "the of capital with city jury freedom de landmark monument".split()
        + [f"w{i}" for i in range(140)]
    )
    frequencies = [1 / (rank + 2) for rank in range(len(vocabulary))]
    texts = [
        " ".join(rng.choices(vocabulary, frequencies, k=rng.randint(1, 14)))
        for _ in range(120)
    ]
    delays = [
        timedelta(0),
        timedelta(hours=5),
        timedelta(days=7),
        timedelta(days=7, microseconds=1),
        -timedelta(1),
    ]
    posts = []
    for text in texts + EDGE_CASE_TEXTS * 2:
        doc_id = rng.choice(
            [f"post_{md5(text or '')}"] * 6 + ["shared", "42", f"post_{md5('')}\n"]
        )
        posted_at = day(rng.choice([0, -1e-6, 3, 6, 7, 130]))
        corpus = rng.choice(["y2005", "y2005", "y2006", "y2006", "_a/b, 007", ""])
        board = rng.choice(["b", "B", "", None])
        posts.append(
            (
                doc_id,
                text,
                corpus,
                board,
                rng.choice([posted_at] * 9 + [None]),
                posted_at + rng.choice(delays),
            )
        )
    spam_post = (
        "advert",
        "buy capital buy now the jury",
        "y2006",
        "ads",
        day(3),
        day(3),
    )
    return (
        posts
        + [spam_post] * 60
        + [("wordless", "!", "silent", "quiet", day(40), day(40))]
    )


def _make_raw_lines(rng: random.Random) -> list[tuple]:
    choices = [
        MARKER,
        MARKER + " x",
        " " + MARKER,
        "",
        "a",
        "café \u2028",
        "two\nlines",
        "some longer line",
    ]
    positions = {
        (rng.choice([-5, 0, 9, 1 << 40]), rng.randrange(-20_000, 40_000))
        for _ in range(150)
    }
    lines = [
        ("big", block, seq, rng.choice(choices)) for block, seq in sorted(positions)
    ]
    return lines + [
        ("five", 0, 0, "abcd"),
        ("six", 0, 0, "abcé"),
        ("marker", 0, 0, MARKER),
        ("blank", 3, 3, ""),
    ]


def _make_report_lines() -> list[tuple]:
    files = {
        (1, "baseline"): [
            "score\tword",
            "3.0\ta",
            " 2.0  b\t",
            "",
            "2.5\tc",
            "9.0\ta",
            "4.25E-4\td",
            "0.0\tz",
        ],
        (1, "rerun"): [
            "3.0000000001\ta",
            " \t",
            "2.1\tb",
            "1.0E999\tc",
            "0.0\tz",
            "0.0\ty",
            "1.0\tUp",
            "1.0\tq\n",
        ],
        (2, "baseline"): ["1.5\tsame"],
        (2, "rerun"): ["1.5 same", "-1.0\tneg", "1\tint", "1.0e2\tlow"],
        (3, "baseline"): ["1.0\talone"],
        (4, "draft"): ["1.0\tother"],
        (5, "rerun"): ["junk"],
    }
    return [
        (*key, line_no, line)
        for key, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_run_requests() -> list[tuple]:
    request_params = [
        ("Capital", "0", "y2005"),
        ("capital", "+1", "y2005"),
        ("the", "0000000000002", "y2006"),
        ("jury", " 1", ""),
        ("jury", "1\n", "_a/b, 007"),
        ("007", "4294967297", "y2006"),
        ("\u212aelvin", "\u0661", "y2006"),
        ("capital city", None, "y2006"),
        ("", "-0", "y2006"),
        ("jury", "1", "silent"),
        ("jury", "-2147483648", "y2005"),
        (None, "3", "y2005"),
        ("jury", "0", "Y2005"),
        ("jury", "0", None),
    ]
    requests = [(*row, f"work/{i}", f"out/{i}") for i, row in enumerate(request_params)]
    dir_pairs = [
        ("same", "same"),
        ("out/0", "x"),
        ("y", "work/13"),
        (None, "z"),
        ("z", "q"),
    ]
    dir_pairs += [("w", "../up"), ("v", "out")]
    requests += [("city", "1", "y2005", *pair) for pair in dir_pairs]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    posts = _make_posts(rng)
    sums = [
        (2.0, 3),
        (0.5, 1),
        (0.0, 4),
        (None, 1),
        (NAN, 1),
        (INF, 1),
        (-1.0, 2),
        (1.0, None),
        (1.0, 0),
        (2.0, 3),
    ]
    shard_stats = [
        (
            shard,
            target,
            function,
            word,
            *(sums[shard] if word != "half" else (0.0625, 1)),
        )
        for shard in range(len(sums))
        for target, function in (("capital", 0), ("capital", 1), ("Capital", 0))
        for word in ("the", "Only Here", "capital", "half")
    ]
    scores = [(1, rng.choice([0.0, -0.0]), f"zero{i}") for i in range(130)]
    scores += [
        (1, -2.5, "b"),
        (1, 2.5, "A\tz"),
        (1, -2.5, "\U0001f642"),
        (1, -2.5, "\uff21"),
        (1, -2.5000001, "c"),
    ]
    scores += [(-2, NAN, "nan"), (-2, -INF, "inf"), (-2, -1e-9, ""), (3, NAN, "only")]
    terms = [
        "Capital",
        "capital",
        "jury",
        "jury",
        " jury",
        "",
        None,
        "cap.tal",
        "w139",
        "the",
        "x",
        "absent",
        "city",
    ]
    steps = [
        ("near", 1, 3.0),
        ("near", 3, 1.0),
        ("near", 3, 2.0),
        ("near", 3, 2.0),
        ("late", 4, 5.0),
        ("all", -1, 2.0),
    ]
    steps += [("low", 1, 0.5), ("nan", 1, NAN), ("blank", None, 2.0)]
    steps += [("part", None, 0.5), ("part", 2, 2.0), ("part", 5, None)]
    tables = {
        "posts": posts,
        "documents": [(doc_id, post[1]) for doc_id, post in enumerate(posts)],
        "conversations": [(text,) for text in EDGE_CASE_TEXTS],
        "raw_lines": _make_raw_lines(rng),
        "raw_files": [(path, content, day(0)) for path, content in RAW_FILES.items()],
        "file_changes": FILE_CHANGES,
        "shard_stats": shard_stats + shard_stats[::3],
        "archived_scores": scores,
        "report_lines": _make_report_lines(),
        "run_requests": _make_run_requests(),
        "watch_terms": [
            (term, ["law", "Law", "law", None][i % 4]) for i, term in enumerate(terms)
        ],
        "weight_steps": steps,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def read_texts(data_dir: str) -> list[str | None]:
    return [text for (text,) in read_rows(data_dir, "posts", "text")]


def make_topic_texts(
    n_texts: int, topics: str = "abc", n_words: int = 20, length: int = 30
) -> list[str]:
    """Generate texts with topics assigned round-robin. Word `b7` belongs to topic `b`; all topics share "the"."""
    rng = random.Random(2)

    def sample_word(topic: str) -> str:
        return "the" if rng.random() < 0.15 else f"{topic}{rng.randrange(n_words)}"

    return [
        " ".join(sample_word(topics[i % len(topics)]) for _ in range(length))
        for i in range(n_texts)
    ]
