"""Image outputs: labelled CSV lines and PNG files.

PNG encoding needs zlib and a CRC, so it runs as an Arrow-batched pandas UDF: each
batch of images is encoded with the standard library, one task per partition.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def labeled_csv_line(label: Column, pixels: Column) -> Column:
    """``label,p1,...,p784`` as base-10 integers."""
    return F.concat_ws(",", label.cast("string"), F.array_join(pixels, ","))


def write_csv_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Headerless CSV text, one line per row; fails if ``path`` exists."""
    lines.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def _chunk(kind: bytes, data: bytes) -> bytes:
    body = kind + data
    return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body) & 0xFFFFFFFF)


def encode_png(pixels, width: int = 28, height: int = 28, packed_rgb: bool = True) -> bytes:
    """An 8-bit PNG of one image.

    With ``packed_rgb`` each value is drawn as the RGB colour with that packed value
    (red = v >> 16, green = (v >> 8) & 255, blue = v & 255), so 0..255 appears as
    shades of blue on black; otherwise the image is greyscale.
    """
    values = np.asarray(pixels, dtype=np.int64).reshape(height, width)
    if packed_rgb:
        rgb = np.stack([(values >> 16) & 255, (values >> 8) & 255, values & 255], axis=-1).astype(np.uint8)
        raw, colour_type = rgb.reshape(height, width * 3), 2
    else:
        raw, colour_type = values.astype(np.uint8), 0
    scanlines = np.hstack([np.zeros((height, 1), dtype=np.uint8), raw]).tobytes()
    header = struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    return (PNG_SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(scanlines))
            + _chunk(b"IEND", b""))


@F.pandas_udf(BinaryType())
def png_of_pixels(pixels: pd.Series) -> pd.Series:
    return pixels.map(lambda p: encode_png(p))


@F.pandas_udf(BinaryType())
def grey_png_of_pixels(pixels: pd.Series) -> pd.Series:
    return pixels.map(lambda p: encode_png(p, packed_rgb=False))


def render_png(images: DataFrame, pixels_col: str = "pixels", greyscale: bool = False) -> DataFrame:
    """Add ``png``: the image as a 28 by 28 PNG, in packed-RGB colours (blue on black)
    or, with ``greyscale``, as grey levels."""
    encoder = grey_png_of_pixels if greyscale else png_of_pixels
    return images.withColumn("png", encoder(F.col(pixels_col)))


def decode_png(data: bytes):
    """(width, height, colour type, rows of bytes) of an 8-bit, filter-0 PNG as written above."""
    assert data[:8] == PNG_SIGNATURE
    pos, chunks = 8, {}
    while pos < len(data):
        (n,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        chunks.setdefault(kind, b"")
        chunks[kind] += data[pos + 8:pos + 8 + n]
        pos += 12 + n
    width, height, _, colour_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    raw = zlib.decompress(chunks[b"IDAT"])
    channels = 3 if colour_type == 2 else 1
    stride = 1 + width * channels
    rows = [raw[r * stride + 1:(r + 1) * stride] for r in range(height)]
    return width, height, colour_type, rows
