"""CLI to refresh, update, load, query and profile the star schema, or run any named job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame

from askmart.catalog import JOB_MODULES, get_all_jobs, get_module_jobs
from askmart.functions.text import PANDAS_NULL_TOKENS
from askmart.model.star import Star
from askmart.plans.erasure import OwnerTables
from askmart.plans.incremental import StarLoad
from askmart.plans.refresh import Refresh
from askmart.quality import control_totals, profiles
from askmart.quality.checks import CheckFailed
from askmart.reports.star_reports import run_sql
from askmart.schemas import DATASETS, STAR_TABLES
from askmart.session import build_session
from askmart.sources.delivery import SOURCE_FORMATS, Delivery, open_delivery
from askmart.sources.landed_files import EmptyDelivery
from askmart.storage.lake import LAKE_FORMATS, Lake, NotPublished
from askmart.storage.store import TableStore
from askmart.storage.warehouse import LOAD_MODES, LoadRefused, Warehouse, open_warehouse
from askmart.storage.workspace import resolve_output_location

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a check fails or the operation is rejected."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("askmart").setLevel(logging.INFO)
    try:
        result_df = arguments.command(arguments)
    except CheckFailed as exc:
        print(f"check failed: {exc}", file=sys.stderr)
        return 1
    except (EmptyDelivery, LoadRefused, NotPublished) as exc:
        print(f"refused: {exc}", file=sys.stderr)
        return 1
    if result_df is not None and arguments.save:
        result_df.write.parquet(arguments.save)
    elif result_df is not None:
        result_df.show(arguments.show, truncate=60)
    return 0


def _refresh(arguments: argparse.Namespace) -> DataFrame:
    lake = _open_lake(arguments)
    warehouse = _connect_warehouse(arguments) if arguments.warehouse else None
    staging_path = resolve_output_location(lake.spark, arguments.staging)
    Refresh(*_resolve_deliveries(arguments), staging_path, arguments.row_cap).run(
        lake, warehouse
    )
    return control_totals.key_totals(lake=lake.read_all())


def _update(arguments: argparse.Namespace) -> DataFrame:
    questions, tags = _resolve_deliveries(arguments)
    load = StarLoad(build_session(), arguments.store)
    load.apply(questions.reusable_rows(), tags.reusable_rows(), tags.order).commit()
    return load.report()


def _load(arguments: argparse.Namespace) -> None:
    warehouse = _connect_warehouse(arguments)
    tables = arguments.table
    if arguments.lake:
        warehouse.load_star(
            _open_lake(arguments), arguments.mode or "replace", tables or STAR_TABLES
        )
    elif arguments.columns and len(tables) == 1:
        mode = arguments.mode or "append"
        warehouse.load_files(tables[0], arguments.files, arguments.columns, mode)
    else:
        raise SystemExit("--files needs --columns and one --table")


def _roll_back(arguments: argparse.Namespace) -> None:
    Lake(build_session(), arguments.lake).roll_back()


def _erase(arguments: argparse.Namespace) -> None:
    spark = build_session()
    OwnerTables(spark, arguments.tables).erase(spark.read.parquet(arguments.requests))


def _run_query(arguments: argparse.Namespace) -> DataFrame:
    if arguments.store:
        star = Star.read(TableStore(build_session(), arguments.store).read)
    else:
        star = Star.read(_open_lake(arguments).read_all(STAR_TABLES).get)
    return run_sql(
        star, arguments.statement, arguments.camel_case or arguments.dictionary_names
    )


def _profile(arguments: argparse.Namespace) -> DataFrame:
    profile_df = profiles.numeric_profile(_open_lake(arguments).read_all())
    return profiles.format_profile(profile_df).orderBy("table_name", "column_name")


def _profile_inputs(arguments: argparse.Namespace) -> DataFrame:
    profile_df = profiles.delivery_profile(*_resolve_deliveries(arguments))
    return profiles.format_profile(profile_df).orderBy("dataset", "column_name")


def _run_job(arguments: argparse.Namespace) -> DataFrame:
    job = get_all_jobs()[arguments.job]
    if arguments.output is None:
        return job(build_session(), arguments.data)
    if "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{arguments.job} keeps no tables; use --save to store its result"
        )
    return job(build_session(), arguments.data, output_dir=arguments.output)


def _list_jobs(_: argparse.Namespace) -> None:
    for module in JOB_MODULES:
        print(f"\n{module.__doc__.splitlines()[0]}")
        for name, job in get_module_jobs(module).items():
            print(f"  {name}: {job.__doc__.splitlines()[0]}")


def _open_lake(arguments: argparse.Namespace) -> Lake:
    lake = Lake(
        build_session(),
        arguments.lake,
        arguments.lake_format,
        arguments.dictionary_names,
    )
    for table, version in lake.editions().items():
        if version.row_cap is not None:
            log.warning(
                "the lake's %s was built with a row cap of %d", table, version.row_cap
            )
    return lake


def _connect_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return open_warehouse(
        build_session(),
        arguments.warehouse,
        arguments.database,
        arguments.buckets,
        options=(
            json.loads(arguments.options.read_text()) if arguments.options else None
        ),
        column_types=dict(arguments.column_type),
    )


def _resolve_deliveries(arguments: argparse.Namespace) -> list[Delivery]:
    spark, deliveries = build_session(), []
    for dataset, source_path in zip(DATASETS, (arguments.questions, arguments.tags)):
        dataset = replace(
            dataset.with_id_header(arguments.id_header), time_format=arguments.times
        )
        if arguments.pandas_nulls:
            dataset = replace(dataset, extra_null_tokens=PANDAS_NULL_TOKENS)
        deliveries.append(
            open_delivery(spark, source_path, dataset, arguments.source_format)
        )
    return deliveries


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--questions", required=True, help="location of the question files"
    )
    parser.add_argument("--tags", required=True, help="location of the tag files")
    parser.add_argument("--source-format", choices=SOURCE_FORMATS, default="zip")
    parser.add_argument(
        "--id-header", default="Id", help="how the files spell their first column"
    )
    parser.add_argument(
        "--times", metavar="PATTERN", help="Spark pattern of zone-less UTC times"
    )
    parser.add_argument(
        "--pandas-nulls",
        action="store_true",
        help="read tags such as null and nan as missing",
    )


def _add_lake_options(parser: argparse.ArgumentParser, **alternatives: str) -> None:
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--lake", help="location of the published tables")
    for name, help_text in alternatives.items():
        location_group.add_argument(f"--{name}", help=help_text)
    parser.add_argument("--lake-format", choices=LAKE_FORMATS, default="csv")
    parser.add_argument(
        "--dictionary-names",
        action="store_true",
        help="name columns like TagID and AnswerCount",
    )


def _add_warehouse_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--warehouse",
        required=required,
        help="a folder for catalog tables, or a jdbc: address",
    )
    parser.add_argument(
        "--database", help="of the catalog tables; default: named by the folder"
    )
    parser.add_argument(
        "--buckets", type=int, help="bucket both catalog facts by question"
    )
    parser.add_argument(
        "--options",
        type=Path,
        metavar="FILE",
        help="JSON of JDBC options, such as the password",
    )
    parser.add_argument(
        "--column-type",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "TYPE"),
        help="the database's type for a column of a new JDBC table",
    )


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print"
    )
    output.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="askmart", description=__doc__)
    commands = parser.add_subparsers(required=True)

    refresh = commands.add_parser(
        "refresh", parents=[output], help="build, check and publish"
    )
    _add_source_options(refresh)
    _add_lake_options(refresh)
    _add_warehouse_options(refresh, required=False)
    refresh.add_argument(
        "--staging", help="where stages are kept; give the same one to resume"
    )
    refresh.add_argument(
        "--row-cap", type=int, help="use only this many rows of each input"
    )
    refresh.set_defaults(command=_refresh)

    update = commands.add_parser(
        "update", parents=[output], help="merge an extract into a star"
    )
    _add_source_options(update)
    update.add_argument(
        "--store", required=True, help="location of the star, new or existing"
    )
    update.set_defaults(command=_update)

    load = commands.add_parser(
        "load", help="load published tables or CSV files into a warehouse"
    )
    _add_lake_options(load, files="location of any CSV files with a header")
    _add_warehouse_options(load, required=True)
    load.add_argument(
        "--table", action="append", default=[], help="default: the star's four"
    )
    load.add_argument(
        "--columns", metavar="DDL", help="of the files, such as 'id bigint, n int'"
    )
    load.add_argument(
        "--mode", choices=LOAD_MODES, help="default: replace, but append for files"
    )
    load.set_defaults(command=_load)

    roll_back = commands.add_parser(
        "roll-back", help="take back the lake's latest publication"
    )
    roll_back.add_argument(
        "--lake", required=True, help="location of the published tables"
    )
    roll_back.set_defaults(command=_roll_back)

    erase = commands.add_parser(
        "erase", help="erase owners from the fact, history and reports"
    )
    erase.add_argument(
        "--tables", required=True, help="folder of the four stored tables"
    )
    erase.add_argument(
        "--requests", required=True, help="Parquet table with owner_user_id"
    )
    erase.set_defaults(command=_erase)

    sql = commands.add_parser("sql", parents=[output], help="run Spark SQL on the star")
    _add_lake_options(sql, store="location of a star that is kept by update")
    sql.add_argument("statement")
    sql.add_argument(
        "--camel-case", action="store_true", help="spell columns like AnswerCount"
    )
    sql.set_defaults(command=_run_query)

    profile = commands.add_parser(
        "profile", parents=[output], help="profile the published tables"
    )
    _add_lake_options(profile)
    profile.set_defaults(command=_profile)

    inputs = commands.add_parser(
        "profile-inputs", parents=[output], help="profile an extract"
    )
    _add_source_options(inputs)
    inputs.set_defaults(command=_profile_inputs)

    run = commands.add_parser(
        "run", parents=[output], help="run a named job on a data folder"
    )
    run.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder of the landed Parquet tables"
    )
    run.add_argument("--output", help="where the job keeps the tables that it writes")
    run.set_defaults(command=_run_job)

    commands.add_parser("jobs", help="list the named jobs").set_defaults(
        command=_list_jobs
    )
    return parser
