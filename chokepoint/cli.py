"""Command-line interface to list jobs, run a job, load an upload, or query the stored tables."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chokepoint.catalog import JOBS, JOBS_BY_SUBJECT, VIEWS
from chokepoint.plans.dimensions.uploads import LAYOUTS, load_upload
from chokepoint.session import build_session, releasing_stages
from chokepoint.sources.stored import StoredTable, register_views

# Option value parsers, keyed by the type of the option's default.
_OPTION_PARSERS = {
    bool: {"true": True, "false": False}.__getitem__,
    int: int,
    str: str,
    date: lambda text: date.today() if text == "today" else date.fromisoformat(text),
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(
        datetime.fromisoformat(timestamp) for timestamp in text.split(",") if timestamp
    ),
}


def get_job_options(name: str) -> dict[str, object]:
    """Return a job's options and their defaults, excluding its input and output directories."""
    parameters = inspect.signature(JOBS[name]).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if type(parameter.default) in _OPTION_PARSERS
    }


def parse_options(name: str, assignments: Sequence[str]) -> dict[str, object]:
    """A job's options from texts like `as_of=2025-03-01`. Unless one of them says otherwise, it runs as of today."""
    defaults = get_job_options(name)
    options = {"as_of": date.today()} if "as_of" in defaults else {}
    for assignment in assignments:
        option, _, text = assignment.partition("=")
        try:
            options[option] = _OPTION_PARSERS[type(defaults[option])](text)
        except (KeyError, ValueError):
            raise SystemExit(
                f"cannot use {assignment!r}; {name} takes: {', '.join(defaults) or 'nothing'}"
            ) from None
    return options


def run_job(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    options: Mapping[str, object],
) -> DataFrame:
    """Run a job and store its result under the job's name, unless it writes its own output or publishes a view."""
    job = JOBS[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **options)
    result = job(spark, input_dir, **options)
    if job in VIEWS:
        return result
    table = StoredTable(spark, f"{output_dir}/{name}", result.schema)
    table.replace(result)
    return table.read()


def run_query(
    spark: SparkSession, statement: str, output_dir: str, input_dir: str | None = None
) -> DataFrame:
    """Run SQL against the stored tables and, if `input_dir` is given, the live views over the raw tables."""
    register_views(spark, output_dir)
    if input_dir:
        for publish_view in VIEWS:
            publish_view(spark, input_dir)
    return spark.sql(statement)


def list_jobs() -> str:
    """List each job with the first line of its docstring, grouped by subject."""
    lines = []
    for subject, jobs in JOBS_BY_SUBJECT.items():
        lines += [
            subject,
            *(
                f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(list_jobs())
        return
    options = parse_options(args.job, args.set) if args.command == "run" else {}
    spark = build_session()
    with releasing_stages(spark):
        if args.command == "run":
            result = run_job(spark, args.job, args.input, args.output, options)
        elif args.command == "load":
            result = load_upload(
                spark, args.input, LAYOUTS[args.layout], args.output, args.strict
            )
        else:
            result = run_query(spark, args.statement, args.output, args.input)
        result.show(args.rows)


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--output", required=True, help="the folder of the stored tables"
    )
    shared.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )

    parser = argparse.ArgumentParser(
        prog="chokepoint", description="Commodity supply-risk analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser(
        "run", parents=[shared], help="run a job and store its result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--input",
        required=True,
        help="the folder of the raw tables, or catalog:DATABASE",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="such as smooth=true",
    )

    load = commands.add_parser(
        "load", parents=[shared], help="load CSV files by a declared layout"
    )
    load.add_argument("layout", choices=LAYOUTS)
    load.add_argument("--input", required=True, help="a CSV file, or a folder of them")
    load.add_argument(
        "--strict", action="store_true", help="fail on a field that cannot be typed"
    )

    query = commands.add_parser(
        "query", parents=[shared], help="run Spark SQL on the stored tables"
    )
    query.add_argument("statement")
    query.add_argument(
        "--input", help="the raw tables, if the statement reads a live view"
    )
    return parser
