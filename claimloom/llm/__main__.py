"""Apply one corpus operator to an input folder and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from claimloom.llm import queries
from claimloom.session import build_session

REPORTS = (
    queries.nearest_neighbours,
    queries.benchmark_contamination,
    queries.token_digests,
    queries.near_duplicate_groups,
    queries.personal_data_spans,
    queries.quality_scores,
    queries.main_texts,
    queries.threaded_conversations,
    queries.toxicity_scores,
    queries.shard_assignment,
)


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="claimloom.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("input", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the report")
    args = parser.parse_args(argv)
    reports[args.report](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
