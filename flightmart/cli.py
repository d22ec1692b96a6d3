"""Command-line interface with one subcommand per stage and job, for scheduled or manual runs."""

import datetime as dt
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from flightmart.catalog import QUERIES
from flightmart.functions.dates import RUN_TIMEZONE, current_run_date
from flightmart.plans.flights import ingest as flights_ingest
from flightmart.plans.flights import job as flights_job
from flightmart.plans.flights import star as flights_star
from flightmart.plans.flights.compaction import LandedFeed
from flightmart.plans.monthly import ingest as monthly_ingest
from flightmart.plans.monthly import job as monthly_job
from flightmart.plans.monthly import star as monthly_star
from flightmart.plans.network.trips import trip_recommendations
from flightmart.session import build_session
from flightmart.sources.feed_json import read_responses
from flightmart.sources.landing import Landed
from flightmart.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flightmart").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _monthly_land(args: Namespace) -> None:
    """Land CSV files as the monthly snapshot of a run date."""
    _land_csv(args, args.landing)


def _monthly_star(args: Namespace) -> None:
    """Build the monthly star schema from a landed snapshot."""
    monthly_star.build_star(
        build_session(), args.snapshots, args.run_date, args.star, args.preview
    )


def _monthly_publish(args: Namespace) -> None:
    """Replace the monthly warehouse tables with a saved star schema."""
    monthly_star.publish(args.star, _build_warehouse(args))


def _monthly_run(args: Namespace) -> None:
    """Land CSV files, build the monthly star schema and publish it."""
    monthly_job.run(partial(_land_csv, args), args.lake, _build_warehouse(args))


def _flights_land(args: Namespace) -> None:
    """Land saved feed responses as dated snapshots."""
    _land_responses(args, args.landing)


def _flights_star(args: Namespace) -> None:
    """Build the flight star schema from a landed snapshot."""
    flights_star.build_star(build_session(), args.snapshots, args.run_date, args.star)


def _flights_publish(args: Namespace) -> None:
    """Replace the flight warehouse tables with a saved star schema."""
    flights_star.publish(args.star, _build_warehouse(args))


def _flights_run(args: Namespace) -> None:
    """Land saved feed responses, build the flight star schema and publish it."""
    flights_job.run(partial(_land_responses, args), args.lake, _build_warehouse(args))


def _flights_compact(args: Namespace) -> None:
    """Compact the small files of landed feed records and drop duplicate pages."""
    LandedFeed(build_session(), args.records).compact()


def _run_query(args: Namespace) -> None:
    """Run a job, report or stream on the tables in a data directory."""
    query = QUERIES[args.name]
    values = {
        name: getattr(args, name)
        for name in ("output_dir", "every", "between", "until")
    }
    options = {name: value for name, value in values.items() if value}
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{args.name} does not take --{min(unsupported).replace('_', '-')}"
        )
    _save_or_show(query(build_session(), args.data, **options), args)


def _recommend_trip(args: Namespace) -> None:
    """Recommend the month, carriers and routing for one trip."""
    trip = (args.origin, args.destination)
    _save_or_show(
        trip_recommendations(build_session(), args.data, trip).orderBy("place"), args
    )


def _list_queries(args: Namespace) -> None:
    """List the available queries."""
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    print("\n".join(f"{name:30}{summary}" for name, summary in summaries.items()))


def _land_csv(args: Namespace, landing_dir: str) -> Landed:
    strict = not args.allow_missing_columns
    return monthly_ingest.land_csv(
        build_session(), args.csv, args.run_date, landing_dir, strict
    )


def _land_responses(args: Namespace, landing_dir: str) -> Landed:
    responses = read_responses(build_session(), args.json)
    return flights_ingest.land_responses(
        responses, landing_dir, args.limit, args.run_date
    )


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.database, args.warehouse)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=40)


_WAREHOUSE_OPTIONS = ("--database", "--warehouse")
_CSV_OPTIONS = ("--csv", "--run-date", "--allow-missing-columns")
_RESPONSE_OPTIONS = ("--json", "--run-date", "--limit")
_QUERY_OPTIONS = ("--output-dir", "--every", "--between", "--until")
_COMMANDS = {
    "monthly-land": (_monthly_land, *_CSV_OPTIONS, "--landing"),
    "monthly-star": (_monthly_star, "--snapshots", "--run-date", "--star", "--preview"),
    "monthly-publish": (_monthly_publish, "--star", *_WAREHOUSE_OPTIONS),
    "monthly-run": (_monthly_run, *_CSV_OPTIONS, "--lake", *_WAREHOUSE_OPTIONS),
    "flights-land": (_flights_land, *_RESPONSE_OPTIONS, "--landing"),
    "flights-star": (_flights_star, "--snapshots", "--run-date", "--star"),
    "flights-publish": (_flights_publish, "--star", *_WAREHOUSE_OPTIONS),
    "flights-run": (_flights_run, *_RESPONSE_OPTIONS, "--lake", *_WAREHOUSE_OPTIONS),
    "flights-compact": (_flights_compact, "--records"),
    "query": (_run_query, "name", "--data", "--save", *_QUERY_OPTIONS),
    "trip": (_recommend_trip, "origin", "destination", "--data", "--save"),
    "list": (_list_queries,),
}


def _argument_specs() -> dict[str, dict]:
    def required(help_text: str) -> dict:
        return {"required": True, "help": help_text}

    return {
        "name": {
            "choices": QUERIES,
            "metavar": "NAME",
            "help": "a name from the list command",
        },
        "origin": {"help": "IATA code of the airport to leave from"},
        "destination": {"help": "IATA code of the airport to fly to"},
        "--csv": required("file, folder or glob of monthly CSV files"),
        "--json": required("file, folder or glob of feed responses, one to a file"),
        "--data": required("folder of the input tables"),
        "--landing": required("folder for area=snapshots and area=quarantine"),
        "--snapshots": required("folder of the run_date=... snapshots"),
        "--records": required("folder of landed feed records, partitioned by run_date"),
        "--star": required("folder of the star's tables"),
        "--lake": required("folder for this job's landing/ and star/"),
        "--database": required("catalog database to publish to"),
        "--warehouse": required("folder for the files of the published tables"),
        "--run-date": {
            "type": dt.date.fromisoformat,
            "default": current_run_date(),
            "help": f"YYYY-MM-DD; today in {RUN_TIMEZONE} by default",
        },
        "--allow-missing-columns": {
            "action": "store_true",
            "help": "land a column that a file lacks as nulls, instead of refusing the download",
        },
        "--between": {
            "type": dt.date.fromisoformat,
            "nargs": 2,
            "metavar": ("FIRST", "LAST"),
            "help": "the run dates that a backfill rebuilds; by default those that need it",
        },
        "--until": {
            "type": dt.date.fromisoformat,
            "help": "the last scheduled run to serve",
        },
        "--limit": {
            "type": int,
            "help": "land only the first so many records of each run date",
        },
        "--preview": {"action": "store_true", "help": "show some cleaned rows first"},
        "--save": {
            "help": "a new folder for the result; without it the first rows are shown"
        },
        "--output-dir": {
            "help": "where a job or stream keeps its tables; scratch by default"
        },
        "--every": {
            "help": "keep a stream running at this interval, such as '30 minutes'"
        },
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="flightmart", description="Flight delay analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    specs = _argument_specs()
    for name, (command, *flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **specs[flag])
    return parser
