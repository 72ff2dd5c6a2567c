"""Run a ready-made corpus job on a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from ledgerlake.llm import jobs
from ledgerlake.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if function.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(function).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to a new directory, or print its first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m ledgerlake.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; by default it is printed",
    )
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    options = parser.parse_args(argv)
    result = JOBS[options.job](build_session(options.master), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
