"""Resolve corpus paths to the directories that contain their documents.

A corpus is either a plain directory of files or one built by incremental imports, with a subdirectory per *batch*
of imported files. Batches are atomic and immutable, and the latest batch lists the ones that are live.
"""

from __future__ import annotations

from wordkin.sources.filesystem import FileSystem

SETTINGS_FILE = "_corpus.json"
LIVE_BATCHES_FILE = "_live.json"


def list_all_batches(fs: FileSystem, corpus_path: str) -> list[str]:
    """Return all batch names of an imported corpus, oldest first, including superseded batches."""
    return [
        entry.name
        for entry in fs.children(corpus_path)
        if entry.name.startswith("batch-")
    ]


def list_live_batches(fs: FileSystem, corpus_path: str) -> list[str]:
    """Return the names of the batches that currently make up an imported corpus, oldest first."""
    batch_names = list_all_batches(fs, corpus_path)
    return (
        fs.read_json(f"{corpus_path}/{batch_names[-1]}/{LIVE_BATCHES_FILE}")
        if batch_names
        else []
    )


def next_batch_name(live_batches: list[str]) -> str:
    return f"batch-{int(live_batches[-1].removeprefix('batch-')) + 1 if live_batches else 1:08d}"


def resolve_data_paths(fs: FileSystem, corpus_path: str) -> list[str]:
    """Return the paths to read: the live batches of an imported corpus, otherwise the corpus path itself."""
    if not fs.exists(f"{corpus_path}/{SETTINGS_FILE}"):
        return [corpus_path]
    return [f"{corpus_path}/{name}" for name in list_live_batches(fs, corpus_path)]


def glob_data_paths(fs: FileSystem, pattern: str) -> list[str]:
    """Return the data paths of every corpus matching a path or glob. Raises `FileNotFoundError` if none match."""
    if not (corpus_paths := fs.matching(pattern)):
        raise FileNotFoundError(f"nothing matches {pattern}")
    return [
        path
        for corpus_path in corpus_paths
        for path in resolve_data_paths(fs, corpus_path)
    ]
