"""Brute-force rasterization. An image is a dict from ``(px, py)`` to a value."""

import math
import struct
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import numpy as np

from tests.support.geometry import box, edges, orientation


@dataclass
class ReferenceRasterizer:
    width: int = 1000
    height: int = 600
    minx: float = -126.79018
    miny: float = 24.863836
    maxx: float = -64.630926
    maxy: float = 50.0

    def pixel(self, x: float, y: float) -> tuple[int, int]:
        px = (
            self.width - 1
            if x == self.maxx
            else math.floor((x - self.minx) * self.width / (self.maxx - self.minx))
        )
        py_from_bottom = (
            self.height - 1
            if y == self.maxy
            else math.floor((y - self.miny) * self.height / (self.maxy - self.miny))
        )
        return px, self.height - 1 - py_from_bottom

    def shows(self, pixel: tuple[int, int]) -> bool:
        return 0 <= pixel[0] < self.width and 0 <= pixel[1] < self.height

    def points(self, points) -> Counter:
        return Counter(
            self.pixel(x, y)
            for x, y in points
            if self.minx <= x <= self.maxx and self.miny <= y <= self.maxy
        )

    def outlines(self, shapes) -> Counter:
        image = Counter()
        for lines in shapes:
            pixels = set()
            for a, b in set(
                edges([[self.pixel(*vertex) for vertex in line] for line in lines])
            ):
                n = max(abs(a[0] - b[0]), abs(a[1] - b[1]), 1)
                pixels.update(
                    tuple((a[i] * (n - k) + b[i] * k + n // 2) // n for i in (0, 1))
                    for k in range(n + 1)
                )
            image.update(filter(self.shows, pixels))
        return image

    def filled(self, polygon) -> list[tuple[int, int]]:
        minx, miny, maxx, maxy = box(polygon)
        (left, bottom), (right, top), pixels = (
            self.pixel(minx, miny),
            self.pixel(maxx, maxy),
            [],
        )
        upward_edges = [(a, b) if a[1] < b[1] else (b, a) for a, b in edges(polygon)]
        for py in range(max(top, 0), min(bottom + 1, self.height)):
            y = self.maxy - (py + 0.5) * (self.maxy - self.miny) / self.height
            active_edges = [(a, b) for a, b in upward_edges if a[1] <= y < b[1]]
            for px in range(max(left, 0), min(right + 1, self.width)):
                x = self.minx + (px + 0.5) * (self.maxx - self.minx) / self.width
                if sum(orientation(a, b, (x, y)) > 0 for a, b in active_edges) % 2:
                    pixels.append((px, py))
        return pixels

    def blurred(self, image: dict, kernel=(1, 4, 6, 4, 1)) -> dict:
        taps = list(enumerate(kernel, -(len(kernel) // 2)))
        convolved = Counter()
        for ((px, py), weight), (dx, x_weight), (dy, y_weight) in product(
            image.items(), taps, taps
        ):
            convolved[px + dx, py + dy] += weight * x_weight * y_weight
        return {
            pixel: weight for pixel, weight in convolved.items() if self.shows(pixel)
        }


def normalize_intensities(image: dict) -> dict:
    peak = max(image.values(), default=1)
    return {pixel: 255 * value // peak for pixel, value in image.items()}


def pack_argb(alpha=255, red=255, green=255, blue=255) -> int:
    return alpha << 24 | red << 16 | green << 8 | blue


def read_png(path: Path) -> tuple[tuple[int, int], dict]:
    """Return the size of an unfiltered RGBA PNG and the colours of its non-zero pixels, verifying all checksums."""
    data, offset, chunks = path.read_bytes(), 8, []
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    while offset < len(data):
        end = offset + 8 + int.from_bytes(data[offset : offset + 4])
        assert zlib.crc32(data[offset + 4 : end]) == int.from_bytes(data[end : end + 4])
        chunks.append((data[offset + 4 : offset + 8], data[offset + 8 : end]))
        offset = end + 4
    assert (chunks[0][0], chunks[-1][0]) == (b"IHDR", b"IEND")
    width, height, *colour_format = struct.unpack(">II5B", chunks[0][1])
    assert colour_format == [8, 6, 0, 0, 0]
    rows = np.frombuffer(
        zlib.decompress(
            b"".join(body for chunk_type, body in chunks if chunk_type == b"IDAT")
        ),
        np.uint8,
    )
    rows = rows.reshape(height, 1 + 4 * width)
    assert not rows[:, 0].any()
    image = rows[:, 1:].reshape(height, width, 4)
    nonzero_pixels = np.argwhere(image.view(np.uint32)[:, :, 0]).tolist()
    return (width, height), {
        (px, py): pack_argb(*np.roll(image[py, px], 1).tolist())
        for py, px in nonzero_pixels
    }
