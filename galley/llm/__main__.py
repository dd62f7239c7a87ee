"""Run one corpus job: `python -m galley.llm <job> <data folder> <output folder>`."""

import argparse
from collections.abc import Sequence

from galley.llm.jobs import all_jobs
from galley.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m galley.llm", description="Run one corpus job on a data folder."
    )
    parser.add_argument("job", choices=sorted(all_jobs()))
    parser.add_argument(
        "data", help="the folder that holds the job's tables as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    all_jobs()[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
