"""Run a training-data job with its production settings, and store the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from isotherm.llm import queries
from isotherm.session import build_session

JOBS = {
    "identify-languages": queries.identify_languages,
    "encode": queries.encode_documents,
    "mix-sources": queries.mix_sources,
    "count-tokens": queries.count_tokens,
    "group-near-duplicates": queries.group_near_duplicates,
    "find-neighbours": queries.find_neighbours,
    "score-quality": queries.score_quality,
    "score-likelihood": queries.score_likelihood,
    "scan-secrets": queries.scan_secrets,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="isotherm.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)
