"""Load files, run the two main reports, or run any built-in job from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tarjetero.loading import load_table
from tarjetero.operators.ranking import COMPARISONS
from tarjetero.plans import (
    backfills,
    balances,
    categories,
    customers,
    deliveries,
    estimates,
    loads,
    quality,
    tables,
)
from tarjetero.reports import category_report, streak_report
from tarjetero.sinks.catalog import (
    describe_table_schemas,
    replace_table,
    get_table_location,
)
from tarjetero.sinks.jdbc import Connection

_COMMAND_GROUPS = (
    loads,
    deliveries,
    tables,
    quality,
    categories,
    balances,
    customers,
    backfills,
    estimates,
)


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``tarjetero.plans``, keyed by name."""
    return {
        name: job
        for module in _COMMAND_GROUPS
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The cluster and catalog come from the Spark configuration."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tarjetero", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value_kwargs = {"action": "append", "default": [], "type": _pair}

    def add_command(
        name: str, handler: Callable, outputs_rows: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if outputs_rows:
            output_group = subparser.add_mutually_exclusive_group()
            output_group.add_argument(
                "--output", metavar="FOLDER", help="write a new Parquet folder"
            )
            output_group.add_argument(
                "--save-as", metavar="TABLE", help="replace an external table"
            )
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument("table")
    load_parser.add_argument("paths", nargs="+", help="files, folders or glob patterns")
    sink_group = load_parser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--location", help="folder under which the table's files are kept"
    )
    sink_group.add_argument(
        "--jdbc", metavar="URL", type=Connection, help="load into a SQL warehouse"
    )
    load_parser.add_argument("--sep", default=",", help="separator of CSV files")
    load_parser.add_argument(
        "--sheet", default="1", help="name or number of the workbook sheet"
    )
    load_parser.add_argument(
        "--type", metavar="COLUMN=TYPE", help="fix a column's type", **key_value_kwargs
    )
    load_parser.add_argument(
        "--shards", type=int, default=1, help="least number of parallel writers"
    )
    load_parser.add_argument(
        "--batch-mib", type=float, help="size limit of a written file"
    )

    categories_parser = add_command("categories", _categories, outputs_rows=True)
    for table in ("customers", "transactions", "categories"):
        categories_parser.add_argument(table, help="table name")
    categories_parser.add_argument("-n", type=int, default=2)
    categories_parser.add_argument("--comparison", choices=COMPARISONS, default="<=")
    categories_parser.add_argument(
        "--start", type=date.fromisoformat, help="first purchase date"
    )
    categories_parser.add_argument(
        "--end", type=date.fromisoformat, help="last purchase date"
    )

    streaks_parser = add_command("streaks", _streaks, outputs_rows=True)
    for table in ("balances", "exits"):
        streaks_parser.add_argument(table, help="table name")
    streaks_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="ignore later cut-offs"
    )
    streaks_parser.add_argument(
        "--keep-active", action="store_true", help="include who never left"
    )

    add_command("jobs", _jobs).add_argument(
        "job", nargs="?", choices=get_builtin_jobs(), metavar="JOB"
    )
    run_parser = add_command("run", _run, outputs_rows=True)
    run_parser.add_argument("job", choices=get_builtin_jobs(), metavar="JOB")
    run_parser.add_argument("data_dir", help="folder that holds <table>.parquet")
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="pass an argument to the job",
        **key_value_kwargs,
    )
    return parser


def _load(options: argparse.Namespace) -> None:
    """Replace a table with the contents of CSV files and workbooks."""
    spark = _get_spark_session()
    load_result = load_table(
        spark,
        options.paths,
        options.table,
        location=options.location,
        connection=options.jdbc,
        sep=options.sep,
        sheet=int(options.sheet) if options.sheet.isdecimal() else options.sheet,
        overrides=dict(options.type),
        shards=options.shards,
        batch_mib=options.batch_mib,
    )
    if options.jdbc:
        load_result.table.printSchema()
        return
    schema_df = describe_table_schemas(spark, {options.table: options.table})
    schema_df.show(len(load_result.table.columns), truncate=False)
    print(
        f"{load_result.table.count()} rows stored in {get_table_location(spark, options.table)}"
    )


def _categories(options: argparse.Namespace) -> None:
    """Rank each customer's spending categories."""
    report_df = category_report(
        _get_spark_session(),
        options.customers,
        options.transactions,
        options.categories,
        n=options.n,
        comparison=options.comparison,
        start=options.start,
        end=options.end,
    )
    _output_result(report_df, options)


def _streaks(options: argparse.Namespace) -> None:
    """Find each customer's longest streak in one balance band."""
    report_df = streak_report(
        _get_spark_session(),
        options.balances,
        options.exits,
        as_of=options.as_of,
        keep_active=options.keep_active,
    )
    _output_result(report_df, options)


def _jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs, or describe one."""
    if options.job:
        job = get_builtin_jobs()[options.job]
        print(inspect.getdoc(job))
        for name, default in _get_job_parameters(job).items():
            print(f"  --set {name}=...  (default: {default})")
        return
    for name, job in get_builtin_jobs().items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job on a folder of tables."""
    job = get_builtin_jobs()[options.job]
    job_kwargs = {name: _parse_value(text) for name, text in options.set}
    accepted_params = list(_get_job_parameters(job))
    if unknown_params := sorted(set(job_kwargs) - set(accepted_params)):
        raise ValueError(f"{options.job} takes {accepted_params}, not {unknown_params}")
    _output_result(job(_get_spark_session(), options.data_dir, **job_kwargs), options)


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Map a job's parameters to their defaults, excluding the session and data directory."""
    return {
        param.name: param.default
        for param in [*inspect.signature(job).parameters.values()][2:]
    }


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    elif options.save_as:
        replace_table(df, options.save_as)
    else:
        df.show(truncate=40)


def _get_spark_session() -> SparkSession:
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide data skew.
    builder = SparkSession.builder.config(
        "spark.shuffle.accurateBlockSkewedFactor", "5"
    )
    return builder.appName("tarjetero").getOrCreate()


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_value(text: str) -> object:
    """Parse JSON values such as numbers and lists. Anything else, such as a date, stays a string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
