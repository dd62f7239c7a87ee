"""Command-line interface. Run `python -m galley <command>`, or pass the same arguments through `spark-submit`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from galley.config import Config, ConfigError
from galley.jobs import all_jobs
from galley.plans.dimensions import dimension
from galley.plans.erasure import count_rows, describe_erasure, erase_customers
from galley.plans.ledger import read_ledger
from galley.plans.refresh import describe_warehouse, refresh_warehouse
from galley.plans.uploads import load_csv_tables, upsert_menu_uploads
from galley.schemas import MENU_ITEMS
from galley.session import build_session
from galley.sources.interfaces import LoadMode


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write its result."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is None:
        for name, job in sorted(all_jobs().items()):
            print(f"{name:36} {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        config = Config.load(arguments.config) if arguments.config else Config()
        result_df = arguments.command(build_session(config.spark), config, arguments)
    except ConfigError as error:
        parser.error(str(error))
    if result_df is None:
        return
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=60)


def _run_job(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> DataFrame:
    job = all_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    options = dict(
        _parse_job_option(parameters, assignment) for assignment in arguments.set
    )
    if config.warehouse and "warehouse" in parameters:
        options["warehouse"] = config.open_warehouse(spark)
    if config.topic and "topic" in parameters:
        options["topic"] = config.open_topic(spark)
    return job(spark, arguments.data, **options)


def _refresh_warehouse(
    spark: SparkSession, config: Config, _: argparse.Namespace
) -> DataFrame:
    warehouse = config.open_warehouse(spark)
    refresh_warehouse(
        config.open_source(spark),
        config.open_topic(spark),
        warehouse,
        config.review_analysis(spark),
    )
    return describe_warehouse(warehouse)


def _show_ledger(
    spark: SparkSession, config: Config, _: argparse.Namespace
) -> DataFrame:
    return read_ledger(config.open_warehouse(spark)).orderBy(
        desc("run_no"), "dataset", "measure"
    )


def _erase_customers(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> DataFrame:
    warehouse = config.open_warehouse(spark)
    counts_before = count_rows(warehouse)
    erase_customers(warehouse, spark.read.parquet(arguments.customers))
    return describe_erasure(warehouse, counts_before)


def _load_csv(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> DataFrame:
    target = (
        config.open_database(spark)
        if arguments.into == "source"
        else config.open_warehouse(spark).staging
    )
    csv_options = {"separator": arguments.separator, "encoding": arguments.encoding}
    return load_csv_tables(
        spark, arguments.uploads, target, mode=arguments.mode, **csv_options
    )


def _load_menus(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> DataFrame:
    menu_table = upsert_menu_uploads(
        arguments.uploads, dimension(config.open_warehouse(spark).silver, MENU_ITEMS)
    )
    return menu_table.read().dropna(subset="drop_id")


def _list_superseded(
    spark: SparkSession, config: Config, _: argparse.Namespace
) -> None:
    for folder in config.open_warehouse(spark).superseded():
        print(folder)


def _parse_job_option(
    parameters: dict[str, inspect.Parameter], assignment: str
) -> tuple[str, int | date | datetime]:
    parsers = {
        int: int,
        date: date.fromisoformat,
        datetime: _parse_timestamp,
        datetime | None: _parse_timestamp,
    }
    option_parsers = {
        name: parsers[param.annotation]
        for name, param in parameters.items()
        if param.annotation in parsers
    }
    name, _, raw_value = assignment.partition("=")
    if name not in option_parsers:
        raise ConfigError(
            f"This job has no option {name!r}; it has: {', '.join(option_parsers) or 'none'}"
        )
    try:
        return name, option_parsers[name](raw_value)
    except ValueError as error:
        raise ConfigError(f"{name}: {error}") from error


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "galley", description="Order and review analytics for a restaurant chain."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="list the jobs that `run` knows").set_defaults(
        command=None
    )

    def add_command(
        name: str, handler: Callable, summary: str, needs_config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--config",
            required=needs_config,
            help="TOML file with the deployment's settings",
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        return subparser

    run_parser = add_command("run", _run_job, "run one job", needs_config=False)
    run_parser.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run_parser.add_argument(
        "data",
        help="a folder of raw tables or, for reports and models, the root of a warehouse",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a date or number of the job",
    )

    add_command(
        "refresh",
        _refresh_warehouse,
        "take new input through bronze and silver to gold",
    )
    add_command(
        "ledger",
        _show_ledger,
        "show the rule failures, dropped rows and changed profiles of each refresh",
    )

    erase_parser = add_command(
        "erase",
        _erase_customers,
        "erase customers' details and reviews, and keep them out of later refreshes",
    )
    erase_parser.add_argument(
        "customers", help="a Parquet table with the column customer_id"
    )

    csv_parser = add_command(
        "load-csv",
        _load_csv,
        "load folders of uploaded CSV files into the five source tables",
    )
    csv_parser.add_argument(
        "uploads", help="the folder that holds one numbered subfolder per upload"
    )
    csv_parser.add_argument("--into", choices=("source", "staging"), default="staging")
    csv_parser.add_argument(
        "--mode", type=LoadMode, choices=list(LoadMode), default=LoadMode.REPLACE
    )
    csv_parser.add_argument("--separator", default=",")
    csv_parser.add_argument("--encoding", default="UTF-8")

    menus_parser = add_command(
        "load-menus", _load_menus, "merge uploaded price lists into the menu dimension"
    )
    menus_parser.add_argument(
        "uploads", help="the folder that holds one numbered subfolder per upload"
    )

    add_command(
        "superseded",
        _list_superseded,
        "list the folders of replaced table versions, which can be removed",
    )
    return parser
