"""Run one corpus job over a directory of Parquet tables and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from starmart.llm import queries
from starmart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.near_duplicates,
        queries.deduplicated_lines,
        queries.rule_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.language_mixtures,
        queries.license_matches,
        queries.benchmark_overlap,
        queries.chat_transcripts,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    parser = argparse.ArgumentParser(prog="python -m starmart.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
