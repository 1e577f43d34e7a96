"""Run one training-data operator over a data folder and write its whole result as Parquet."""

import argparse
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session

COMMANDS = {
    "near-duplicates": queries.near_duplicate_groups,
    "token-counts": queries.document_token_counts,
    "main-text": queries.page_main_texts,
    "licenses": queries.document_licenses,
    "mix": queries.source_mix,
    "repeats": queries.repeated_bytes,
    "contamination": queries.benchmark_overlaps,
    "neighbours": queries.nearest_embeddings,
    "quality": queries.quality_scores,
    "languages": queries.document_languages,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Fails if the output directory already exists."""
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--data", required=True, help="the folder with the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    COMMANDS[args.command](build_session(), args.data).write.parquet(args.output)
