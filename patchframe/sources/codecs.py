"""Byte-level helpers for the raster file formats the archive uses.

Spark's own ``image`` source is 8-bit only, so 16-bit rasters are decoded here
with ``struct``, ``zlib`` and NumPy. These run inside Spark tasks on one file
at a time; the jobs in ``rasters`` and ``files`` distribute them.

Covered: single-band 16-bit TIFF with one or more strips (either byte order,
uncompressed or deflate, optional horizontal predictor), non-interlaced 16-bit
RGB PNG (all five row filters on read, filter 0 on write), and NPY arrays.
"""

from __future__ import annotations

import io
import struct
import zlib

import numpy as np

# TIFF tag numbers used by the reader.
TAG_WIDTH, TAG_HEIGHT, TAG_BITS, TAG_COMPRESSION = 256, 257, 258, 259
TAG_STRIP_OFFSETS, TAG_SAMPLES, TAG_ROWS_PER_STRIP, TAG_STRIP_BYTES = 273, 277, 278, 279
TAG_PLANAR, TAG_PREDICTOR, TAG_SAMPLE_FORMAT = 284, 317, 339
# TIFF field types and their byte sizes: BYTE, ASCII, SHORT, LONG, RATIONAL.
TIFF_TYPE_SIZES = {1: 1, 2: 1, 3: 2, 4: 4, 5: 8, 6: 1, 7: 1, 8: 2, 9: 4, 10: 8, 11: 4, 12: 8, 16: 8}

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


class DecodeError(ValueError):
    """Raised for bytes that are not a supported raster."""


def decode_tiff_u16(data: bytes) -> tuple[int, int, np.ndarray]:
    """Decode a single-band unsigned 16-bit TIFF to ``(height, width, pixels)``.

    ``pixels`` is a flat ``uint16`` array in row-major order. Anything else
    (other sample types, several samples per pixel, truncation) raises DecodeError.
    """
    if len(data) < 8:
        raise DecodeError("file too short")
    order = data[:2]
    if order == b"II":
        end = "<"
    elif order == b"MM":
        end = ">"
    else:
        raise DecodeError("not a TIFF byte-order mark")
    magic, ifd = struct.unpack(end + "HI", data[2:8])
    if magic != 42:
        raise DecodeError("not a classic TIFF")
    if ifd + 2 > len(data):
        raise DecodeError("truncated directory")
    (count,) = struct.unpack(end + "H", data[ifd:ifd + 2])
    if ifd + 2 + 12 * count > len(data):
        raise DecodeError("truncated directory")
    tags: dict[int, list[int]] = {}
    for i in range(count):
        entry = data[ifd + 2 + 12 * i: ifd + 14 + 12 * i]
        tag, typ, n = struct.unpack(end + "HHI", entry[:8])
        size = TIFF_TYPE_SIZES.get(typ)
        if size is None or typ not in (1, 3, 4) or n == 0:
            continue
        total = size * n
        raw = entry[8:8 + total] if total <= 4 else _slice(data, struct.unpack(end + "I", entry[8:12])[0], total)
        fmt = {1: "B", 3: "H", 4: "I"}[typ]
        tags[tag] = list(struct.unpack(end + fmt * n, raw))
    try:
        width, height = tags[TAG_WIDTH][0], tags[TAG_HEIGHT][0]
        offsets, counts = tags[TAG_STRIP_OFFSETS], tags[TAG_STRIP_BYTES]
    except KeyError as err:
        raise DecodeError(f"missing tag {err}") from None
    if tags.get(TAG_BITS, [1])[0] != 16 or tags.get(TAG_SAMPLES, [1])[0] != 1:
        raise DecodeError("not single-band 16-bit")
    if tags.get(TAG_SAMPLE_FORMAT, [1])[0] != 1:
        raise DecodeError("not unsigned integer samples")
    compression = tags.get(TAG_COMPRESSION, [1])[0]
    if len(offsets) != len(counts):
        raise DecodeError("strip tables disagree")
    parts = []
    for off, n in zip(offsets, counts):
        chunk = _slice(data, off, n)
        if compression == 1:
            parts.append(chunk)
        elif compression in (8, 32946):
            try:
                parts.append(zlib.decompress(chunk))
            except zlib.error as err:
                raise DecodeError(f"bad deflate stream: {err}") from None
        else:
            raise DecodeError(f"unsupported compression {compression}")
    body = b"".join(parts)
    need = width * height * 2
    if len(body) < need:
        raise DecodeError("pixel data truncated")
    pixels = np.frombuffer(body[:need], dtype=end + "u2").astype(np.uint16)
    if tags.get(TAG_PREDICTOR, [1])[0] == 2:
        pixels = np.cumsum(pixels.reshape(height, width), axis=1, dtype=np.uint16).reshape(-1)
    return height, width, pixels


def _slice(data: bytes, offset: int, n: int) -> bytes:
    if offset + n > len(data):
        raise DecodeError("truncated")
    return data[offset:offset + n]


def encode_tiff_u16(pixels: np.ndarray, height: int, width: int, big_endian: bool = False,
                    deflate: bool = False) -> bytes:
    """Write a single-strip, single-band 16-bit TIFF (used to publish rasters)."""
    end = ">" if big_endian else "<"
    body = np.asarray(pixels, dtype=np.uint16).astype(end + "u2").tobytes()
    if deflate:
        body = zlib.compress(body)
    entries = [(TAG_WIDTH, 4, width), (TAG_HEIGHT, 4, height), (TAG_BITS, 3, 16),
               (TAG_COMPRESSION, 3, 8 if deflate else 1), (262, 3, 1), (TAG_STRIP_OFFSETS, 4, 0),
               (TAG_SAMPLES, 3, 1), (TAG_ROWS_PER_STRIP, 4, height), (TAG_STRIP_BYTES, 4, len(body)),
               (TAG_SAMPLE_FORMAT, 3, 1)]
    ifd_size = 2 + 12 * len(entries) + 4
    data_offset = 8 + ifd_size
    out = bytearray(b"MM" if big_endian else b"II")
    out += struct.pack(end + "HI", 42, 8)
    out += struct.pack(end + "H", len(entries))
    for tag, typ, value in entries:
        if tag == TAG_STRIP_OFFSETS:
            value = data_offset
        if typ == 3:
            out += struct.pack(end + "HHIH2x", tag, typ, 1, value)
        else:
            out += struct.pack(end + "HHII", tag, typ, 1, value)
    out += struct.pack(end + "I", 0)
    out += body
    return bytes(out)


def encode_png_rgb16(pixels: np.ndarray, height: int, width: int) -> bytes:
    """Lossless 16-bit RGB PNG of a channel-last image; samples are big-endian as PNG requires."""
    rows = np.asarray(pixels, dtype=np.uint16).reshape(height, width * 3).astype(">u2").view(np.uint8)
    raw = np.concatenate([np.zeros((height, 1), dtype=np.uint8), rows.reshape(height, width * 6)], axis=1)
    def chunk(kind: bytes, payload: bytes) -> bytes:
        return (struct.pack(">I", len(payload)) + kind + payload
                + struct.pack(">I", zlib.crc32(kind + payload) & 0xFFFFFFFF))
    header = struct.pack(">IIBBBBB", width, height, 16, 2, 0, 0, 0)
    return (PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw.tobytes(), 6))
            + chunk(b"IEND", b""))


def decode_png_rgb16(data: bytes) -> tuple[int, int, np.ndarray]:
    """Decode a non-interlaced 16-bit RGB PNG to ``(height, width, channel-last uint16 pixels)``."""
    if not data.startswith(PNG_SIGNATURE):
        raise DecodeError("not a PNG")
    pos, idat, header = 8, [], None
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        payload = _slice(data, pos + 8, length)
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", payload)
        elif kind == b"IDAT":
            idat.append(payload)
        elif kind == b"IEND":
            break
        pos += 12 + length
    if header is None:
        raise DecodeError("no header")
    width, height, depth, color, _, _, interlace = header
    if depth != 16 or color != 2 or interlace != 0:
        raise DecodeError("not a non-interlaced 16-bit RGB PNG")
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    except zlib.error as err:
        raise DecodeError(f"bad image data: {err}") from None
    stride = width * 6
    if raw.size < height * (stride + 1):
        raise DecodeError("image data truncated")
    rows = raw[:height * (stride + 1)].reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        kind, line = rows[y, 0], rows[y, 1:]
        out[y] = _unfilter(kind, line, prev, 6)
        prev = out[y]
    pixels = out.reshape(-1).view(">u2").astype(np.uint16)
    return height, width, pixels


def _unfilter(kind: int, line: np.ndarray, prev: np.ndarray, bpp: int) -> np.ndarray:
    if kind == 0:
        return line.copy()
    if kind == 2:
        return (line.astype(np.uint16) + prev).astype(np.uint8)
    if kind == 1:
        lanes = line.reshape(-1, bpp).astype(np.int64)
        return (np.cumsum(lanes, axis=0) % 256).astype(np.uint8).reshape(-1)
    cur = np.zeros_like(line)
    for i in range(line.size):
        left = int(cur[i - bpp]) if i >= bpp else 0
        up = int(prev[i])
        if kind == 3:
            pred = (left + up) // 2
        elif kind == 4:
            upleft = int(prev[i - bpp]) if i >= bpp else 0
            p = left + up - upleft
            pa, pb, pc = abs(p - left), abs(p - up), abs(p - upleft)
            pred = left if pa <= pb and pa <= pc else (up if pb <= pc else upleft)
        else:
            raise DecodeError(f"unknown PNG filter {kind}")
        cur[i] = (int(line[i]) + pred) % 256
    return cur


def encode_npy(pixels: np.ndarray, height: int, width: int, channels: int = 3) -> bytes:
    """Standard NPY bytes of a ``(height, width, channels)`` little-endian uint16 array."""
    buf = io.BytesIO()
    np.save(buf, np.asarray(pixels, dtype="<u2").reshape(height, width, channels), allow_pickle=False)
    return buf.getvalue()


def decode_npy(data: bytes) -> tuple[int, int, np.ndarray]:
    """Read an NPY ``(height, width, channels)`` integer array back to flat channel-last pixels."""
    try:
        arr = np.load(io.BytesIO(data), allow_pickle=False)
    except Exception as err:
        raise DecodeError(f"not an NPY array: {err}") from None
    if arr.ndim != 3 or arr.dtype.kind not in "ui":
        raise DecodeError("not a (height, width, channels) integer array")
    return int(arr.shape[0]), int(arr.shape[1]), arr.reshape(-1)


def band_blob(values: np.ndarray) -> bytes:
    """One band's values as unsigned 16-bit little-endian bytes, row-major."""
    return np.asarray(values, dtype="<u2").tobytes()


def blob_band(blob: bytes) -> np.ndarray:
    return np.frombuffer(blob, dtype="<u2")
