"""Tests that streaming jobs produce the same tables regardless of batching, duplicate input or restarts."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from planara.files import HadoopFileSystem
from planara.geometry import Envelope
from planara.plans.skew import salted_join
from planara.raster.canvas import Canvas
from planara.session import BROADCAST_BYTES
from planara.sinks.incremental import DailyLog
from planara.sources import swaths
from planara.sources.probes import PROBE_SCHEMA
from planara.streaming.aggregates import (
    count_districts_hourly,
    keep_heat_tiles,
    keep_newest_temperature,
)
from planara.streaming.feeds import Feed, ProbeDeduplicator
from planara.streaming.ingest import ingest_wkt_stream
from planara.streaming.transitions import track_zone_transitions
from tests.support import frames, geometry
from tests.support.comparing import assert_rows_equal
from tests.support.images import ReferenceRasterizer


def make_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, minute)


def make_probe(
    point_id: int,
    observed_at: datetime | None,
    x: float | None,
    device: int | None = 1,
    payload: int | None = None,
) -> tuple:
    return (
        point_id,
        device,
        observed_at,
        make_timestamp(20, point_id % 24),
        x,
        1.0,
        payload,
    )


class LandingDirectory:
    """Source directory where tests write input files for a stream."""

    def __init__(self, folder):
        self.folder = folder / "landing"
        self.output = str(folder / "output")
        self.folder.mkdir()
        self.feed = Feed(str(self.folder), files_per_batch=1)

    def deliver(self, rows, schema: str = PROBE_SCHEMA) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            frames.table(rows, schema), path := self.folder / f"{file_index}.parquet"
        )
        os.utime(path, (path.stat().st_mtime + file_index,) * 2)


@pytest.fixture
def landing(tmp_path) -> LandingDirectory:
    return LandingDirectory(tmp_path)


@pytest.fixture
def interrupted(monkeypatch):
    """Run a job three times: fail just before its next update is published, fail just after, then run to completion."""

    def run_with_failures(job):
        original_publish = HadoopFileSystem.publish

        def fail_before_publish(*_):
            raise OSError("stopped")

        def fail_after_publish(*args):
            original_publish(*args)
            raise OSError("stopped")

        for failing_publish in (fail_before_publish, fail_after_publish):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(HadoopFileSystem, "publish", failing_publish)
                job()
        return job()

    return run_with_failures


def test_district_counts(spark, landing, interrupted):
    multipolygon_wkt = (
        "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((2 0, 4 0, 4 2, 2 2, 2 0)))"
    )
    rows = [
        (1, multipolygon_wkt),
        (2, geometry.to_text(geometry.make_rectangle(4, 0, 8, 2))),
        (3, None),
    ]
    districts = frames.create_df(spark, rows, "district_id bigint, wkt string")

    def run_job():
        return count_districts_hourly(spark, landing.feed, districts, landing.output)

    first_batch = [
        make_probe(1, make_timestamp(10, 2, 59), 2.0, payload=-80),
        make_probe(2, make_timestamp(19), 4.0),
        make_probe(3, None, 1.0),
        make_probe(4, make_timestamp(19), None),
    ]
    landing.deliver(first_batch + first_batch[:1])
    run_job()
    landing.deliver(
        [
            first_batch[0],
            make_probe(5, make_timestamp(10, 2), 1.0, payload=-71),
            make_probe(6, make_timestamp(1), 7.0, payload=-60),
        ]
    )
    landing.deliver(first_batch)
    expected = [
        (1, make_timestamp(10, 2), 2, -75.5),
        (1, make_timestamp(19), 1, None),
        (2, make_timestamp(19), 1, None),
        (2, make_timestamp(1), 1, -60.0),
    ]
    assert_rows_equal(interrupted(run_job), expected)


def test_heat_tiles(spark, landing, interrupted):
    def run_job():
        return keep_heat_tiles(
            spark,
            landing.feed,
            landing.output,
            Canvas(12, 4, Envelope(0, 0, 12, 4)),
            tiles=(3, 1),
        )

    landing.deliver(
        [make_probe(1, None, 3.5), make_probe(2, None, 11.0), make_probe(3, None, 50.0)]
    )
    run_job()
    landing.deliver([make_probe(1, None, 3.5), make_probe(4, None, 3.5)])
    reference = ReferenceRasterizer(12, 4, 0, 0, 12, 4)
    image = reference.blurred(reference.points([(3.5, 1), (3.5, 1), (11, 1)]))
    assert_rows_equal(
        interrupted(run_job),
        [(px, py, px // 4, 0, weight) for (px, py), weight in image.items()],
    )


def test_late_probes_retract_and_add_transitions(spark, landing, interrupted):
    zones = frames.polygons(
        spark,
        [geometry.make_rectangle(0, 0, 2, 2), geometry.make_rectangle(2, 0, 4, 2)],
        "line_id",
    )

    def run_job():
        return track_zone_transitions(
            spark, landing.feed, zones, landing.output
        ).select("point_id", "zone_id", "transition")

    landing.deliver(
        [
            make_probe(1, make_timestamp(5), 1.0),
            make_probe(2, make_timestamp(9), 1.0),
            make_probe(3, make_timestamp(9), 3.0, device=2),
            make_probe(4, make_timestamp(9), 1.0, device=None),
        ]
    )
    assert_rows_equal(run_job(), [(1, 0, "enter"), (3, 1, "enter")])
    landing.deliver(
        [make_probe(5, make_timestamp(2), 1.0), make_probe(1, make_timestamp(5), 1.0)]
    )
    assert_rows_equal(interrupted(run_job), [(5, 0, "enter"), (3, 1, "enter")])
    landing.deliver(
        [
            make_probe(6, make_timestamp(7, 8), 2.0),
            make_probe(7, make_timestamp(7, 8), 9.0),
        ]
    )
    expected = [
        (5, 0, "enter"),
        (6, 1, "enter"),
        (7, 0, "exit"),
        (7, 1, "exit"),
        (2, 0, "enter"),
        (3, 1, "enter"),
    ]
    assert_rows_equal(run_job(), expected)


def test_probe_shuffle_prunes_columns_and_skips_non_matching_large_zones(
    spark, landing, configure, monkeypatch
):
    shuffle_inputs = []

    def spy_salted_join(probes_df, *args, **kwargs):
        shuffle_inputs.append(
            (
                [name for name in probes_df.columns if not name.startswith("_")],
                probes_df.count(),
            )
        )
        return salted_join(probes_df, *args, **kwargs)

    monkeypatch.setattr("planara.plans.cells.salted_join", spy_salted_join)
    configure({BROADCAST_BYTES: 500})
    small_zones = [geometry.make_rectangle(x, 0.5, x + 1, 1.5) for x in range(0, 20, 2)]
    zones = frames.polygons(
        spark, [*small_zones, geometry.make_rectangle(18, -20, 70, 20)], "line_id"
    )
    track = [
        make_probe(n, make_timestamp(5, n), x)
        for n, x in enumerate([0.5, 1.5, 18.0, 70.0, 71.0])
    ]
    invalid_probes = [
        track[2],
        make_probe(5, None, 0.5),
        make_probe(6, make_timestamp(6), None),
        make_probe(7, make_timestamp(6), 0.5, device=None),
    ]
    landing.deliver(track + invalid_probes)
    transitions = track_zone_transitions(spark, landing.feed, zones, landing.output)
    expected = [
        (0, 0, "enter"),
        (1, 0, "exit"),
        (2, 9, "enter"),
        (2, 10, "enter"),
        (3, 9, "exit"),
        (4, 10, "exit"),
    ]
    assert_rows_equal(transitions.select("point_id", "zone_id", "transition"), expected)
    assert shuffle_inputs == [(["point_id", "x", "y"], len(track) + 2)]


def test_cloudy_or_older_readings_do_not_overwrite_latest_temperature(spark, landing):
    granules = frames.create_df(
        spark,
        [
            (1, "a", make_timestamp(2)),
            (1, "a", make_timestamp(2)),
            (2, "b", make_timestamp(3)),
            (3, "c", make_timestamp(1)),
            (4, "d", None),
        ],
        swaths.GRANULE_SCHEMA,
    )
    for readings in (
        [(1, 0.0, 100), (1, -1.0, 100)],
        [(2, 0.0, 0), (2, -1.0, 50)],
        [(3, 0.0, 300), (4, 0.0, 400), (5, 0.0, 500)],
    ):
        landing.deliver(
            [
                (granule_id, 0, n, 0.0, lon, lst, 0, 0, 0, 0)
                for n, (granule_id, lon, lst) in enumerate(readings)
            ],
            swaths.CELL_SCHEMA,
        )
    assert_rows_equal(
        keep_newest_temperature(spark, landing.feed, granules, landing.output),
        [(0, 0, make_timestamp(2), 1, 100), (-64, 0, make_timestamp(3), 2, 50)],
    )


def test_text_files_are_ingested_incrementally(spark, landing):
    def run_job():
        return ingest_wkt_stream(
            spark, Feed(str(landing.folder), "text"), landing.output
        )

    assert run_job().isEmpty()
    # The malformed lines are synthetic.
    (landing.folder / "west.csv").write_text(
        "WKT;DN\nPOLYGON ((0 0, 4 0, 4 4, 0 0));-70\n\n"
    )
    run_job()
    (landing.folder / "east.csv").write_text("POLYGON ((0 0;-80")
    assert_rows_equal(
        run_job(),
        [
            ("west.csv", 3, 1, 1, 1, 0.0, 0.0, 4.0, 4.0),
            ("east.csv", 1, 0, 1, 0, None, None, None, None),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{landing.output}/polygons").select("line_id", "payload"),
        [(1, -70)],
    )
    rejected = spark.read.parquet(f"{landing.output}/rejected").select(
        "line_id", "reason"
    )
    assert_rows_equal(rejected, [(0, "header"), (2, "blank"), (3, "geometry")])


def test_files_read_per_batch_stay_constant_as_history_grows(
    spark, landing, monkeypatch
):
    file_counts, original_read = [], DailyLog.read

    def spy_read(log, days):
        file_counts.append(len((df := original_read(log, days)).inputFiles()))
        return df

    monkeypatch.setattr(DailyLog, "read", spy_read)
    deduplicator = ProbeDeduplicator(spark, landing.output)
    for batch_id in range(20):
        rows = [
            (day, make_timestamp(day + 1)) for day in {batch_id, max(batch_id - 2, 0)}
        ]
        new_probes = deduplicator.admit(
            frames.create_df(spark, rows, "point_id bigint, arrived_at timestamp_ntz"),
            batch_id,
        )
        assert_rows_equal(new_probes, [(batch_id,)])
    assert file_counts[-1] == file_counts[4] > 0

    file_counts.clear()
    for batch_id in range(20):
        landing.deliver(
            [
                make_probe(2 * batch_id, make_timestamp(batch_id + 3, 1), 1.0),
                make_probe(2 * batch_id + 1, make_timestamp(batch_id + 2, 2), 9.0),
            ]
        )
    zones = frames.polygons(spark, [geometry.make_rectangle(0, 0, 2, 2)], "line_id")
    assert (
        track_zone_transitions(spark, landing.feed, zones, landing.output).count() == 39
    )
    assert file_counts[-1] == file_counts[4] > 0
