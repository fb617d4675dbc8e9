"""Command-line interface. Each command runs a job function and exposes that function's parameters as options.

Options can also be read from a file, with one or more per line, by passing ``@file``.
"""

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Sequence
from dataclasses import MISSING, fields
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from planara.geometry import Envelope
from planara.jobs import ingest, join, maps, overlay, places, suite, trips, warehouse
from planara.queries.catalog import run_query
from planara.raster.canvas import Canvas
from planara.raster.colours import ChannelRamp
from planara.session import build_session
from planara.sources.lines import Source
from planara.streaming import aggregates
from planara.streaming.feeds import Feed
from planara.streaming.ingest import ingest_wkt_stream
from planara.streaming.transitions import track_zone_transitions

COMMANDS: dict[str, Callable[..., Any]] = {
    "join": join.join_files,
    "ingest": ingest.ingest,
    "export-wkt": ingest.export_wkt,
    "scatter": maps.scatter_map,
    "framed": maps.framed_map,
    "scatter-tiles": maps.tiled_scatter_map,
    "svg": maps.vector_map,
    "heat": maps.heat_image,
    "heat-tiles": maps.heat_tiles,
    "choropleth": maps.choropleth,
    "swath": maps.swath_map,
    "pyramid": maps.density_pyramid,
    "suite": suite.map_suite,
    "merge-edits": warehouse.merge_edits,
    "refresh-counts": warehouse.refresh_counts,
    "repair": warehouse.repair_table,
    "overlay": overlay.overlay_shapes,
    "store-by-place": places.store_by_place,
    "balance-grid": places.balance_grid,
    "save-on-grid": places.save_on_grid,
    "trip-flows": trips.save_trip_flows,
    "learn-regions": places.learn_regions,
    "sketch-devices": places.sketch_devices,
    "trace-temperature": places.trace_temperature,
    "stream-ingest": ingest_wkt_stream,
    "stream-districts": aggregates.count_districts_hourly,
    "stream-heat": aggregates.keep_heat_tiles,
    "stream-temperature": aggregates.keep_newest_temperature,
    "stream-transitions": track_zone_transitions,
    "query": run_query,
}

# Parameters of these types expand to one option per field, such as --windows and --windows-separator.
_OPTION_GROUPS = (Source, Feed, Canvas, ChannelRamp)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("planara").setLevel(logging.INFO)
    job = COMMANDS[options["command"]]
    spark = build_session(f"planara {options['command']}")
    result = job(
        spark,
        **{
            name: _resolve_argument(spark, options, name, arg_type)
            for name, arg_type, _ in _get_job_parameters(job)
        },
    )
    (result.matches if isinstance(result, join.JoinReport) else result).show(
        truncate=60
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "planara", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.convert_arg_line_to_args = lambda line: shlex.split(line, comments=True)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            _add_options(subparser, *parameter)
    return parser


def _get_job_parameters(job: Callable[..., Any]) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each job parameter after the SparkSession."""
    _, *parameters = inspect.signature(job).parameters.values()
    return [
        (
            p.name,
            _unwrap_type(p.annotation),
            MISSING if p.default is p.empty else p.default,
        )
        for p in parameters
    ]


def _unwrap_type(annotation: Any) -> Any:
    if isinstance(annotation, UnionType):
        return next(member for member in get_args(annotation) if member is not NoneType)
    return annotation


def _get_option_name(group: str, field: str) -> str:
    return group if field == "location" else f"{group}_{field}"


def _add_options(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    if arg_type in _OPTION_GROUPS:
        for field in fields(arg_type):
            field_default = getattr(default, field.name, field.default)
            _add_options(
                parser,
                _get_option_name(name, field.name),
                _unwrap_type(field.type),
                field_default,
            )
    else:
        kwargs = (
            {"required": True}
            if default is MISSING
            else {"default": default, "help": "default: %(default)s"}
        )
        parser.add_argument(
            "--" + name.replace("_", "-"), **kwargs | _get_argparse_kwargs(arg_type)
        )


def _get_argparse_kwargs(arg_type: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for parsing a value of the given type."""
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if arg_type is DataFrame:
        return {"metavar": "PARQUET_TABLE"}
    if arg_type is Envelope:
        return {
            "type": float,
            "nargs": 4,
            "metavar": tuple(bound.upper() for bound in Envelope._fields),
        }
    kwargs_by_origin = {
        Literal: {"choices": get_args(arg_type)},
        tuple: {"type": int, "nargs": 2},
        Sequence: {"nargs": "+"},
    }
    return kwargs_by_origin.get(get_origin(arg_type), {"type": arg_type})


def _resolve_argument(
    spark: SparkSession, options: dict[str, Any], name: str, arg_type: Any
) -> Any:
    if arg_type in _OPTION_GROUPS:
        return arg_type(
            *(
                _resolve_argument(
                    spark, options, _get_option_name(name, field.name), field.type
                )
                for field in fields(arg_type)
            )
        )
    if arg_type is DataFrame:
        return spark.read.parquet(options[name])
    return Envelope(*options[name]) if arg_type is Envelope else options[name]
