"""Run a predefined corpus query on a directory of tables and write the full result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from runwatch.llm import queries
from runwatch.session import build_session
from runwatch.sources.scratch import scratch_scope

COMMANDS = {
    "quality": queries.quality_scores,
    "contamination": queries.benchmark_contamination,
    "pieces": queries.piece_encoding,
    "languages": queries.document_languages,
    "near-duplicates": queries.near_duplicates,
    "urls": queries.url_verdicts,
    "toxicity": queries.toxicity_scores,
    "personal-data": queries.personal_data,
    "rules": queries.quality_rule_verdicts,
    "lines": queries.deduplicated_lines,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="runwatch.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:17}{query.__doc__}" for name, query in COMMANDS.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=COMMANDS, metavar="query", help="one of the queries below"
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder of documents, labels, benchmark and pages",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        COMMANDS[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
