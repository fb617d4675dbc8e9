"""Write pixel DataFrames as PNG files without rendering a large image in any single process.

Tasks render and compress horizontal bands. Each band ends on a deflate flush point, so the compressed bands can simply
be concatenated in order. Their size depends only on the canvas, not on the input data.
"""

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from planara.files import HadoopFileSystem
from planara.plans.staging import stage
from planara.raster.canvas import Canvas, Tiling

_BAND_KEY = ["tile_x", "tile_y", "top"]
_PIXELS_PER_BAND = 1 << 19
# Above this canvas size, the driver fetches compressed bands one partition at a time.
_MAX_PIXELS_PER_FETCH = 40_000_000

# PNG and zlib format constants.
_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_RGBA_8_BITS = bytes([8, 6, 0, 0, 0])
_ZLIB_HEADER = b"\x78\x01"
_FINAL_BLOCK = b"\x03\x00"
_ADLER_MODULUS = 65521


def save_png(pixels: DataFrame, canvas: Canvas, path: str) -> None:
    """Write ``px, py, argb`` rows to a single PNG file. Missing pixels are transparent."""
    single_tile = Tiling(canvas, 1, 1)
    save_png_tiles(
        single_tile.split(pixels.select("px", "py", "argb")),
        single_tile,
        lambda tile_x, tile_y: path,
    )


def save_png_tiles(
    tiles: DataFrame, tiling: Tiling, get_tile_path: Callable[[int, int], str]
) -> None:
    """Write one PNG file per tile, including empty tiles."""
    width, height = tiling.tile_width, tiling.tile_height
    band_height = max(_PIXELS_PER_BAND // width, 1)
    bands = _encode_bands(tiles, tiling, band_height)
    next_band = next(bands, None)
    encode_empty_band = cache(
        lambda n_rows: _compress(np.zeros((n_rows, width), ">u4"))
    )

    def iter_chunks(tile_x: int, tile_y: int) -> Iterator[bytes]:
        nonlocal next_band
        yield _SIGNATURE + _encode_chunk(
            b"IHDR", struct.pack(">II", width, height) + _RGBA_8_BITS
        )
        yield _encode_chunk(b"IDAT", _ZLIB_HEADER)
        running_checksum = zlib.adler32(b"")
        for top in range(0, height, band_height):
            n_rows = min(band_height, height - top)
            if next_band and next_band[:3] == (tile_x, tile_y, top):
                (data, checksum), next_band = next_band[3:], next(bands, None)
            else:
                data, checksum = encode_empty_band(n_rows)
            running_checksum = _combine_adler32(
                running_checksum, checksum, n_rows * (1 + 4 * width)
            )
            yield _encode_chunk(b"IDAT", data)
        yield _encode_chunk(
            b"IDAT", _FINAL_BLOCK + struct.pack(">I", running_checksum)
        ) + _encode_chunk(b"IEND", b"")

    fs = HadoopFileSystem(tiles.sparkSession)
    for tile in tiling.tiles():
        fs.write(get_tile_path(*tile), iter_chunks(*tile))


def _encode_bands(tiles: DataFrame, tiling: Tiling, band_height: int) -> Iterator[Row]:
    """Return the tile, top row, compressed data and checksum of each non-empty band, sorted by band key."""
    width = tiling.tile_width
    height = tiling.tile_height

    def encode_band(band: pa.Table) -> pa.Table:
        top = band["top"][0].as_py()
        colours = band["argb"].to_numpy().astype(np.uint32)
        image = np.zeros((min(band_height, height - top), width), ">u4")
        image[band["local_y"].to_numpy() - top, band["local_x"].to_numpy()] = (
            colours << 8 | colours >> 24
        )
        data, checksum = _compress(image)
        return (
            band.select(_BAND_KEY)
            .slice(0, 1)
            .append_column("data", [[data]])
            .append_column("checksum", [[checksum]])
        )

    bands_df = (
        tiles.selectExpr(
            "tile_x",
            "tile_y",
            f"local_y - local_y % {band_height} AS top",
            "local_x",
            "local_y",
            "argb",
        )
        .groupBy(*_BAND_KEY)
        .applyInArrow(
            encode_band, "tile_x int, tile_y int, top int, data binary, checksum bigint"
        )
    )
    if tiling.canvas.width * tiling.canvas.height <= _MAX_PIXELS_PER_FETCH:
        return iter(sorted(bands_df.collect()))
    return stage(bands_df).orderBy(*_BAND_KEY).toLocalIterator()


def _compress(image: np.ndarray) -> tuple[bytes, int]:
    """Prefix each scanline with a zero byte ("no filter") and return the deflate blocks and Adler-32 checksum."""
    scanlines = np.pad(image.view(np.uint8), ((0, 0), (1, 0)))
    compressor = zlib.compressobj(level=3, wbits=-zlib.MAX_WBITS)
    return compressor.compress(scanlines) + compressor.flush(
        zlib.Z_SYNC_FLUSH
    ), zlib.adler32(scanlines)


def _combine_adler32(first: int, second: int, second_length: int) -> int:
    """Compute the Adler-32 checksum of two concatenated byte strings from their individual checksums."""
    (first_high, first_low), (second_high, second_low) = divmod(first, 1 << 16), divmod(
        second, 1 << 16
    )
    high = (first_high + second_high + second_length * (first_low - 1)) % _ADLER_MODULUS
    return high << 16 | (first_low + second_low - 1) % _ADLER_MODULUS


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )
