"""Command-line interface: `python -m wordkin <command>`."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql.functions import col

from wordkin.catalog import all_queries
from wordkin.functions.text import ENCODINGS
from wordkin.jobs import ingest
from wordkin.jobs.rank import (
    CORPUS_FORMATS,
    RankSettings,
    rank_archived_runs,
    rank_corpus,
)
from wordkin.operators.distances import DISTANCE_MODES
from wordkin.operators.ranking import DEFAULT_LIMIT, LIMIT_MODES
from wordkin.session import build_session
from wordkin.sources.file_tree import scan_tree
from wordkin.sources.parquet import publish_table
from wordkin.sources.score_files import SCORE_FORMATS

Arguments = argparse.Namespace


def _settings(args: Arguments, default_score_format: str) -> RankSettings:
    return RankSettings.from_options(
        args.target,
        args.function,
        args.config,
        distance=args.distance,
        limit=args.limit,
        k=args.k,
        corpus_format=args.corpus_format,
        score_format=args.score_format or default_score_format,
    )


def _rank(args: Arguments) -> None:
    """Rank the words of a stored corpus, or of all that match a pattern, by their association with a target word."""
    if args.output is None and not args.scores_only:
        raise ValueError("an output folder is required unless --scores-only is given")
    settings = _settings(args, "text" if args.scores_only else "parquet")
    output = None if args.scores_only else args.output
    rank_corpus(
        build_session(), args.corpus, args.scores, output, settings, resume=args.resume
    )


def _import(args: Arguments) -> None:
    """Add a text file, or the new and rewritten plain and bzip2 files of a folder tree, to a stored corpus."""
    spark = build_session()
    corpus = ingest.import_corpus(
        spark,
        args.source,
        args.output,
        format=args.corpus_format,
        encoding=args.encoding,
    )
    print(f"{corpus.origins().count()} documents in {corpus.folder}")
    if n_quarantined := corpus.quarantine().count():
        print(f"{n_quarantined} damaged files are quarantined:")
        corpus.quarantine().show(truncate=False)
    for batch_dir in corpus.replaced_batches():
        print(f"{batch_dir} is no longer part of the corpus and may be deleted")


def _import_and_rank(args: Arguments) -> None:
    """Go from raw text files to a ranking in one run."""
    settings = _settings(args, "parquet")
    ingest.import_and_rank(
        build_session(), args.source, args.work, args.output, settings
    )


def _report(args: Arguments) -> None:
    """Store what an import would find in each file, and print the totals."""
    report = publish_table(
        ingest.import_report(scan_tree(build_session(), args.source, args.encoding)),
        args.output,
    )
    report.filter(col("status") == "total").select(
        "n_docs", "n_bytes", "avg_bytes"
    ).show()


def _rank_stored(args: Arguments) -> None:
    """Rank the score SequenceFiles of earlier runs, one subfolder per run."""
    rank_archived_runs(build_session(), args.source, args.output, args.k)


def _convert(args: Arguments) -> None:
    """Convert SequenceFile corpora, one subfolder per corpus, into one Parquet table."""
    ingest.convert_corpora(build_session(), args.source, args.output)


def _export(args: Arguments) -> None:
    """Export the texts of a Parquet table as a SequenceFile corpus keyed by content."""
    ingest.export_corpus(
        build_session().read.parquet(args.source), args.output, args.text_column
    )


def _query(args: Arguments) -> None:
    """Run a ready-made query over a folder of tables."""
    query = all_queries().get(args.name)
    if query is None:
        raise ValueError(f"unknown query {args.name!r}: see the list command")
    result = query(build_session(), args.tables)
    if args.output:
        publish_table(result, args.output)
    else:
        result.show(truncate=60)


def _list(args: Arguments) -> None:
    """List the ready-made queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _add_rank_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--target", help="the target word")
    parser.add_argument(
        "--function",
        help="0: presence (default), 1: favour near words, 2: favour far words",
    )
    parser.add_argument(
        "--config", help="an XML file with the properties targetWord and funcNum"
    )
    parser.add_argument("--distance", choices=DISTANCE_MODES, default="nearest")
    parser.add_argument(
        "--limit", choices=LIMIT_MODES, default="global", help="what -k applies to"
    )
    parser.add_argument(
        "--score-format",
        choices=SCORE_FORMATS,
        help="default: parquet, or text for --scores-only",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wordkin", description="Word-association analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Arguments], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    import_parser = add_command("import", _import, "source")
    import_parser.add_argument("output", nargs="?", default=ingest.DEFAULT_OUTPUT)
    rank_parser = add_command("rank", _rank, "corpus", "scores")
    rank_parser.add_argument("output", nargs="?")
    rank_parser.add_argument(
        "--scores-only",
        action="store_true",
        help="stop once every word's score is stored",
    )
    rank_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an earlier run finished",
    )
    import_and_rank_parser = add_command(
        "import-and-rank", _import_and_rank, "source", "work", "output"
    )
    report_parser = add_command("report", _report, "source", "output")
    rank_stored_parser = add_command("rank-stored", _rank_stored, "source", "output")
    add_command("convert", _convert, "source", "output")
    add_command("export", _export, "source", "output").add_argument(
        "--text-column", default="text"
    )
    add_command("query", _query, "name", "tables").add_argument(
        "--output", help="store the result as Parquet"
    )
    add_command("list", _list)

    for subparser in (rank_parser, import_and_rank_parser):
        _add_rank_options(subparser)
    for subparser in (rank_parser, import_and_rank_parser, rank_stored_parser):
        subparser.add_argument(
            "-k", type=int, default=DEFAULT_LIMIT, help="how many words to keep"
        )
    for subparser in (import_parser, rank_parser, import_and_rank_parser):
        subparser.add_argument(
            "--corpus-format", choices=CORPUS_FORMATS, default="sequencefile"
        )
    for subparser in (import_parser, report_parser):
        subparser.add_argument("--encoding", choices=ENCODINGS, default="ascii")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        args.run(args)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        print(f"wordkin: {error}", file=sys.stderr)
        return 1
    return 0
