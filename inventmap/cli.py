"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from inventmap import catalog
from inventmap.plans.prepared import PREPARED_SETTING
from inventmap.plans.status import last_failure
from inventmap.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show or save its result. The exit status is 1 if the job recorded a failure."""
    options = vars(build_parser().parse_args(argv))
    name, save_to, num_rows, prepared_dir = (
        options.pop(key) for key in ("job", "save_to", "show", "prepared_dir")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"inventmap {name}").getOrCreate()
    if prepared_dir:
        spark.conf.set(PREPARED_SETTING, prepared_dir)

    warehouse = None
    if "output_dir" in options:
        warehouse = Warehouse(spark, options["output_dir"])
        options["output_dir"] = warehouse.root
        print(f"Publishing to {warehouse.root}", file=sys.stderr)

    result = catalog.jobs()[name](spark, **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=40)
    return 1 if warehouse and last_failure(warehouse, name) else 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with subcommands and options derived from the job signatures."""
    parser = argparse.ArgumentParser(
        prog="inventmap", description="Measure where patents are invented."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(catalog.jobs().items()):
        subparser = subparsers.add_parser(
            name, help=catalog.summary(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the result as Parquet to a new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        subparser.add_argument(
            "--prepared-dir",
            metavar="FOLDER",
            help="where prepare_attribution has published",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_options(parameter.annotation),
            )
    return parser


def _argparse_options(annotation: object) -> dict:
    """Map a type annotation to ``add_argument`` keyword arguments."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    if origin is tuple:
        return {"type": type_args[0], "nargs": 2, "metavar": ("FIRST", "LAST")}
    return {"type": type_args[0] if type_args else annotation}
