"""CLI for running the full pipeline from CSV files or a database, its checks, or a single job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from creditloom.plans import (
    book_statistics,
    data_checks,
    diagnostics,
    end_to_end,
    loading,
    modelling,
    portfolio,
    relational,
    reporting,
    scoring,
    streams,
)
from creditloom.plans.stages import RESULTS
from creditloom.policy import LIMITS, Policy
from creditloom.session import build_session
from creditloom.sources.database import URL_VARIABLE, Database
from creditloom.sources.inputs import MissingTableError
from creditloom.sources.warehouse import Warehouse

_JOB_MODULES = (
    end_to_end,
    loading,
    relational,
    diagnostics,
    data_checks,
    book_statistics,
    modelling,
    scoring,
    portfolio,
    reporting,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Settings are validated before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{job.__doc__.splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
        return

    try:
        policy = Policy(
            **{field.name: getattr(args, field.name) for field in fields(Policy)}
        )
        args.database = Database.from_environment() if args.needs_database else None
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    try:
        args.carry_out(args, policy)
    except MissingTableError as error:
        parser.exit(1, f"creditloom: {error}\n")


def _run_chain(args: argparse.Namespace, policy: Policy) -> None:
    warehouse = Warehouse(build_session(args.local), args.output)
    pipeline = end_to_end.PortfolioPipeline(args.csv, warehouse, policy)
    if args.stage:
        pipeline.run_stage(args.stage)
    else:
        pipeline.resume()
        pipeline.report().show(vertical=True, truncate=False)
    if args.database:
        args.database.write(warehouse.read(RESULTS), RESULTS)


def _run_on_database(args: argparse.Namespace, policy: Policy) -> None:
    warehouse = Warehouse(build_session(args.local), args.output)
    for stage in [args.stage] if args.stage else relational.DATABASE_STAGES:
        relational.DatabaseRun(args.database, warehouse, policy).run_stage(stage)


def _check_tables(args: argparse.Namespace, policy: Policy) -> None:
    warehouse = Warehouse(build_session(args.local), args.output)
    for check in args.only:
        diagnostics.Diagnostics(warehouse, policy).run([check]).show(
            100, truncate=False
        )


def _run_job(args: argparse.Namespace, policy: Policy) -> None:
    spark = build_session(args.local)
    job = discover_jobs()[args.name]
    job_params = inspect.signature(job).parameters
    settings = dict(
        output=args.output, policy=policy, expected_candidates=args.expected_candidates
    )
    result = job(
        spark,
        args.data,
        **{name: settings[name] for name in settings.keys() & job_params},
    )
    if args.output:
        table = Warehouse(spark, args.output).table(f"results/{args.name}")
        result = table.read(table.replace(result))
    result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    for field in fields(Policy):
        flag = "--" + field.name.replace("_", "-")
        options = (
            {"type": float}
            if field.name in LIMITS
            else {"nargs": "+", "metavar": "PURPOSE"}
        )
        common_parser.add_argument(
            flag, default=field.default, help="default: %(default)s", **options
        )

    parser = argparse.ArgumentParser(prog="creditloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="CSV files to a selected portfolio"
    )
    run_parser.add_argument(
        "--csv", required=True, help="the delivered CSV file or folder"
    )
    run_parser.add_argument(
        "--output", required=True, help="the folder for the stored tables"
    )
    run_parser.add_argument(
        "--stage", choices=end_to_end.STAGES, help="run this stage alone"
    )
    publish_help = f"copy the results to ${URL_VARIABLE}"
    run_parser.add_argument(
        "--publish", action="store_true", dest="needs_database", help=publish_help
    )
    run_parser.set_defaults(carry_out=_run_chain)

    db_parser = subparsers.add_parser(
        "database", parents=[common_parser], help=f"run on ${URL_VARIABLE}"
    )
    db_parser.add_argument(
        "--output", required=True, help="the folder for reports and dashboard"
    )
    db_parser.add_argument(
        "--stage", choices=relational.DATABASE_STAGES, help="run only this one"
    )
    db_parser.set_defaults(carry_out=_run_on_database, needs_database=True)

    check_parser = subparsers.add_parser(
        "check", parents=[common_parser], help="check the tables of a run"
    )
    check_parser.add_argument(
        "--output", required=True, help="the folder that the run has written"
    )
    check_parser.add_argument(
        "--only", nargs="+", choices=diagnostics.CHECKS, default=diagnostics.CHECKS
    )
    check_parser.set_defaults(carry_out=_check_tables, needs_database=False)

    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run one job on the input tables"
    )
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="NAME", help="see 'creditloom list'"
    )
    job_parser.add_argument("--data", required=True, help="the folder of input tables")
    job_parser.add_argument(
        "--output", help="the folder for the job's tables and its result"
    )
    job_parser.add_argument(
        "--expected-candidates", type=int, help="the volume to pace approvals for"
    )
    job_parser.set_defaults(carry_out=_run_job, needs_database=False)
    return parser
