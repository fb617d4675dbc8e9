from statistics import fmean

from planara.queries import streams
from tests.support.comparing import assert_rows_equal, covers_queries
from tests.support.images import ReferenceRasterizer
from tests.support.tables import group_by


@covers_queries(streams.stream_district_counts)
def test_stream_district_counts(rows, plain):
    timestamped_pairs = [
        (district, probe)
        for district, probe in plain.district_ids_with_probes
        if probe.observed_at
    ]
    hourly_groups = group_by(
        timestamped_pairs,
        lambda pair: (
            pair[0],
            pair[1].observed_at.replace(minute=0, second=0, microsecond=0),
        ),
    )
    expected = []
    for key, pairs in hourly_groups.items():
        payloads = [probe.payload for _, probe in pairs if probe.payload is not None]
        expected.append((*key, len(pairs), fmean(payloads) if payloads else None))
    assert_rows_equal(rows, expected, tolerance=1e-12)


@covers_queries(streams.stream_heat_tiles)
def test_stream_heat_tiles(rows, plain):
    image = ReferenceRasterizer().blurred(
        ReferenceRasterizer().points((probe.x, probe.y) for probe in plain.probes)
    )
    expected = [
        (px, py, px // 250, py // 150, weight) for (px, py), weight in image.items()
    ]
    assert_rows_equal(rows, expected)


@covers_queries(streams.stream_zone_transitions)
def test_stream_zone_transitions(rows, plain):
    zones_by_probe = group_by(
        plain.zones_with_probes, lambda pair: pair[1], lambda pair: pair[0].line_id
    )
    valid_probes = [
        probe
        for probe in plain.probes
        if probe.device_id is not None and probe.observed_at
    ]
    zones_by_device, expected = {}, []
    for probe in sorted(
        valid_probes, key=lambda probe: (probe.observed_at, probe.point_id)
    ):
        previous_zones = zones_by_device.get(probe.device_id, set())
        current_zones = set(zones_by_probe[probe])
        for zone in previous_zones ^ current_zones:
            expected.append(
                (
                    probe.point_id,
                    zone,
                    probe.device_id,
                    probe.observed_at,
                    "enter" if zone in current_zones else "exit",
                )
            )
        zones_by_device[probe.device_id] = current_zones
    assert_rows_equal(rows, expected)
