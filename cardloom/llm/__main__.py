"""Run one of the text jobs on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from cardloom.llm import queries
from cardloom.session import build_session
from cardloom.workspace import scratch

JOBS = (
    queries.quality_rule_verdicts,
    queries.near_duplicate_groups,
    queries.passage_deduplication,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.document_licenses,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.source_mix,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and clean up its intermediate tables once the result is written."""
    parser = argparse.ArgumentParser(prog="python -m cardloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument("--out", required=True, help="new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)

    spark = build_session("cardloom-llm")
    with scratch(spark):
        options.job(spark, options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
