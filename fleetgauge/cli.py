"""CLI to list and run jobs, stream from a landing directory, and show or export output tables."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from fleetgauge.jobs import JOBS, JOBS_BY_SUBJECT
from fleetgauge.session import build_session
from fleetgauge.sources.delimited import SEMICOLON, line_order, write_delimited
from fleetgauge.sources.editions import OutputFolder, publish
from fleetgauge.sources.tables import read_table
from fleetgauge.streaming import chargers, cubes, inbox, rail
from fleetgauge.streaming.drops import read_file_stream

# Stream name -> (input table, function that starts the query, function that reads its output).
STREAMS = {
    "registration_mix": (
        "registration_cube",
        cubes.start_registration_mix,
        cubes.read_registration_mix,
    ),
    "latest_stock": ("stock_cube", cubes.start_latest_stock, cubes.read_latest_stock),
    "revision_upsert": (
        "cube_revisions",
        cubes.start_revision_upsert,
        cubes.read_revised_cells,
    ),
    "refresh_triggers": (
        "stock_cube",
        cubes.start_refresh_triggers,
        cubes.read_refresh_triggers,
    ),
    "workbook_inbox": (
        "workbook_files",
        inbox.start_workbook_inbox,
        inbox.read_inbox_status,
    ),
    "charger_totals": (
        "charger_outlets",
        chargers.start_charger_totals,
        chargers.read_charger_totals,
    ),
    "breach_alerts": ("rail_rates", rail.start_breach_alerts, rail.read_breach_alerts),
}


def _get_docstring_summary(func) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _list_jobs() -> None:
    for subject, jobs in JOBS_BY_SUBJECT.items():
        print(subject)
        for job in jobs:
            print(f"  {job.__name__:32}{_get_docstring_summary(job)}")
    print("Streams")
    for name, (_, start_query, _) in STREAMS.items():
        print(f"  {name:32}{_get_docstring_summary(start_query)}")


def _run(spark: SparkSession, arguments: Namespace) -> None:
    job = JOBS[arguments.job]
    params = inspect.signature(job).parameters
    if "output_dir" in params:
        options = {
            n: getattr(arguments, n) for n in ("run_time", "line_breaks") if n in params
        }
        job(spark, arguments.input, arguments.output, **options)
    else:
        publish(spark, arguments.output, arguments.job, job(spark, arguments.input))
    print(f"{arguments.job} published in {arguments.output}")


def _watch(spark: SparkSession, arguments: Namespace) -> None:
    table_name, start_query, _ = STREAMS[arguments.stream]
    inputs = [
        read_file_stream(spark, arguments.drops, table_name, arguments.batch_bytes)
    ]
    if "codebook" in inspect.signature(start_query).parameters:
        if not arguments.input:
            raise SystemExit(
                f"{arguments.stream} needs --input, the folder with the codebook"
            )
        inputs.append(read_table(spark, arguments.input, "codebook"))
    start_query(*inputs, arguments.output, arguments.interval).awaitTermination()


def _show(spark: SparkSession, arguments: Namespace) -> None:
    if arguments.stream:
        *_, read_output = STREAMS[arguments.stream]
        read_output(spark, arguments.output).show(arguments.rows, truncate=False)
        return
    edition = OutputFolder(spark, arguments.output).current()
    if arguments.table:
        edition.read(arguments.table).show(arguments.rows, truncate=False)
    else:
        for name in edition.tables:
            print(f"{name:32}{edition.table_path(name)}")


def _export(spark: SparkSession, arguments: Namespace) -> None:
    """Export published tables as semicolon-delimited text.

    Tables published as text keep their row order. Other tables are sorted by all columns.
    """
    edition = OutputFolder(spark, arguments.output).current()
    for name in arguments.tables or edition.tables:
        df = edition.read(name)
        if "dialect" in edition.tables[name]:
            sorted_df = (
                df.withColumn("_line", line_order()).orderBy("_line").drop("_line")
            )
        else:
            sorted_df = df.orderBy(*df.columns)
        write_delimited(sorted_df, f"{arguments.to}/{name}", SEMICOLON)
        print(f"{name:32}{arguments.to}/{name}")


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument("--output", required=True, help="the job's own output folder")
    common.add_argument("--master", help="Spark master, unless spark-submit names one")
    common.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")

    parser = ArgumentParser(
        prog="fleetgauge", description="Periodic transport statistics."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and streams")

    run = commands.add_parser("run", parents=[common], help="run a batch job")
    run.set_defaults(action=_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--input", required=True, help="the folder with the input tables")
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="the time that a refresh logs (default: now)",
    )
    run.add_argument(
        "--no-line-breaks",
        dest="line_breaks",
        action="store_false",
        help="declare that no field of the delivered text files spans lines, so they can be split",
    )

    watch = commands.add_parser(
        "watch", parents=[common], help="follow a folder of file drops"
    )
    watch.set_defaults(action=_watch)
    watch.add_argument("stream", choices=STREAMS, metavar="STREAM")
    watch.add_argument(
        "--drops", required=True, help="the folder that Parquet files arrive in"
    )
    watch.add_argument(
        "--input", help="the folder with the codebook, for registration_mix"
    )
    watch.add_argument(
        "--interval", help="keep running, and look this often: '10 minutes'"
    )
    watch.add_argument(
        "--batch-bytes", type=int, help="cut a backlog into batches of this size"
    )

    show = commands.add_parser(
        "show", parents=[common], help="look at what was published"
    )
    show.set_defaults(action=_show)
    target_group = show.add_mutually_exclusive_group()
    target_group.add_argument(
        "--table", help="print this table instead of listing them all"
    )
    target_group.add_argument(
        "--stream", choices=STREAMS, help="print this stream's result so far"
    )
    show.add_argument("--rows", type=int, default=20)

    export = commands.add_parser(
        "export", parents=[common], help="copy tables as semicolon text"
    )
    export.set_defaults(action=_export)
    export.add_argument(
        "tables", nargs="*", metavar="TABLE", help="default: all of them"
    )
    export.add_argument(
        "--to", required=True, help="a folder that doesn't hold the tables yet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        _list_jobs()
        return
    conf = {
        key: value for key, _, value in (pair.partition("=") for pair in arguments.conf)
    }
    spark = build_session(master=arguments.master, settings=conf)
    arguments.action(spark, arguments)
