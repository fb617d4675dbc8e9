"""Job that renders all seven standard maps in one run."""

import json
import logging
from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from planara.files import HadoopFileSystem
from planara.jobs import maps
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import union_all
from planara.raster.canvas import DOUBLE_SCREEN, SCREEN, Canvas, Tiling
from planara.sinks.images import save_image, save_tiled_image
from planara.sources.loading import Input, reporting_loader

log = logging.getLogger(__name__)


class MapRenderError(RuntimeError):
    """Raised when a map in the suite fails to render. All earlier maps are complete."""


class _Step(NamedTuple):
    name: str
    render: Callable[[str], DataFrame]
    value: str = "weight"
    canvas: Canvas = SCREEN


def map_suite(
    spark: SparkSession,
    polygons: Input,
    rectangles: Input,
    points: Input,
    cells: DataFrame,
    granules: DataFrame,
    output: str,
) -> DataFrame:
    """Render the seven standard maps in order, each to a directory named after it, and return a summary per map.

    Each text input is parsed once, and heat maps of the same size are rendered once. The run stops at the first
    failure; progress is recorded in ``status.json``.
    """
    fs = HadoopFileSystem(spark)
    summaries = []
    completed_steps = []

    def write_status(status: str, **details: str) -> None:
        report = json.dumps({"status": status, "finished": completed_steps, **details})
        fs.write(f"{output}/status.json", [report.encode()])
        log.info("map suite: %s", report)

    write_status("running")
    with reporting_loader(spark, output) as load:
        inputs = {"polygons": polygons, "rectangles": rectangles, "points": points}
        steps = _build_steps(
            spark, cache(lambda layout: load(inputs[layout], layout)), cells, granules
        )
        for step_no, step in enumerate(steps, 1):
            try:
                summaries.append(
                    _summarize_step(step_no, step, step.render(f"{output}/{step.name}"))
                )
            except Exception as error:
                write_status("failed", failed=step.name)
                raise MapRenderError(f"map {step_no}, {step.name}, failed") from error
            completed_steps.append(step.name)
    write_status("succeeded")
    return union_all(summaries)


def _build_steps(
    spark: SparkSession,
    load_input: Callable[[str], DataFrame],
    cells: DataFrame,
    granules: DataFrame,
) -> list[_Step]:
    def render_scatter(output: str) -> DataFrame:
        tasks = [
            partial(job, spark, load_input("polygons"), output)
            for job in (maps.scatter_map, maps.vector_map)
        ]
        return run_concurrently(spark, *tasks)[0]

    def render_choropleth(output: str) -> DataFrame:
        return maps.choropleth(
            spark, load_input("polygons"), load_input("points"), output
        )

    @cache
    def get_heat_map(canvas: Canvas) -> DataFrame:
        return maps.render_heat_map(load_input("rectangles"), canvas)

    def render_heat_tiles(
        output: str, canvas: Canvas = SCREEN, **save_options: bool
    ) -> DataFrame:
        return save_tiled_image(
            get_heat_map(canvas), Tiling(canvas, 4, 4), output, **save_options
        )

    return [
        _Step("scatter_plot", render_scatter),
        _Step(
            "heat_map", lambda output: save_image(get_heat_map(SCREEN), SCREEN, output)
        ),
        _Step("choropleth_map", render_choropleth, "fill"),
        _Step(
            "heat_map_stitched",
            partial(render_heat_tiles, keep_tiles=False, stitch=True),
        ),
        _Step("heat_map_tiles", render_heat_tiles),
        _Step(
            "heat_map_tiles_and_image",
            partial(render_heat_tiles, canvas=DOUBLE_SCREEN, stitch=True),
            canvas=DOUBLE_SCREEN,
        ),
        _Step(
            "swath_scatter_plot", partial(maps.swath_map, spark, cells, granules), "z"
        ),
    ]


def _summarize_step(step_no: int, step: _Step, pixels_df: DataFrame) -> DataFrame:
    return pixels_df.selectExpr(
        f"{step_no} AS step_no",
        f"'{step.name}' AS job",
        f"{step.canvas.width} AS width",
        f"{step.canvas.height} AS height",
        "count(*) AS n_pixels",
        f"bigint(max({step.value})) AS peak",
    )
