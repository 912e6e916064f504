"""Raster codecs against hand-assembled bytes, not only round trips."""

import struct
import zlib

import numpy as np
import pytest

from patchframe.sources import codecs


def _tiff(pixels, h, w, order="<", compression=1, strips=1, predictor=None):
    """A hand-built single-band 16-bit TIFF with ``strips`` strips."""
    rows_per = -(-h // strips)
    data = np.asarray(pixels, dtype=np.uint16).reshape(h, w)
    if predictor == 2:
        data = np.concatenate([data[:, :1], np.diff(data.astype(np.int64), axis=1) % 65536], axis=1).astype(np.uint16)
    chunks = []
    for s in range(strips):
        raw = data[s * rows_per:(s + 1) * rows_per].astype(order + "u2").tobytes()
        chunks.append(zlib.compress(raw) if compression == 8 else raw)
    tags = [(256, 3, 1, w), (257, 3, 1, h), (258, 3, 1, 16), (259, 3, 1, compression), (277, 3, 1, 1),
            (278, 3, 1, rows_per)]
    if predictor:
        tags.append((317, 3, 1, predictor))
    n = len(tags) + 2
    ifd_size = 2 + 12 * n + 4
    arrays_at = 8 + ifd_size
    offsets_at, counts_at = arrays_at, arrays_at + 4 * strips
    data_at = counts_at + 4 * strips
    offsets, pos = [], data_at
    for c in chunks:
        offsets.append(pos)
        pos += len(c)
    out = bytearray(b"II" if order == "<" else b"MM") + struct.pack(order + "HI", 42, 8) + struct.pack(order + "H", n)
    entries = tags + [(273, 4, strips, offsets_at if strips > 1 else offsets[0]),
                      (279, 4, strips, counts_at if strips > 1 else len(chunks[0]))]
    for tag, typ, count, value in sorted(entries):
        if typ == 3 and count == 1:
            out += struct.pack(order + "HHIH2x", tag, typ, count, value)
        else:
            out += struct.pack(order + "HHII", tag, typ, count, value)
    out += struct.pack(order + "I", 0)
    out += b"".join(struct.pack(order + "I", o) for o in offsets)
    out += b"".join(struct.pack(order + "I", len(c)) for c in chunks)
    out += b"".join(chunks)
    return bytes(out)


@pytest.mark.parametrize("order", ["<", ">"])
@pytest.mark.parametrize("compression", [1, 8])
@pytest.mark.parametrize("strips", [1, 3])
def test_tiff_variants(order, compression, strips):
    px = np.array([0, 1, 65535, 300, 40000, 7, 12, 65534, 5, 6, 7, 8], dtype=np.uint16)
    h, w, got = codecs.decode_tiff_u16(_tiff(px, 3, 4, order, compression, strips))
    assert (h, w) == (3, 4) and got.tolist() == px.tolist()


def test_tiff_predictor():
    px = np.array([10, 12, 9, 65535, 0, 1], dtype=np.uint16)
    assert codecs.decode_tiff_u16(_tiff(px, 2, 3, predictor=2, compression=8))[2].tolist() == px.tolist()


def test_tiff_truncated_and_junk_raise():
    good = _tiff(np.arange(16, dtype=np.uint16), 4, 4)
    for bad in (good[:-5], good[:10], b"", b"not a tiff at all"):
        with pytest.raises(codecs.DecodeError):
            codecs.decode_tiff_u16(bad)


def test_encoder_matches_decoder_both_orders_and_deflate():
    px = np.array([0, 65535, 1, 2, 3, 4], dtype=np.uint16)
    for big in (False, True):
        for deflate in (False, True):
            assert codecs.decode_tiff_u16(codecs.encode_tiff_u16(px, 2, 3, big, deflate))[2].tolist() == px.tolist()


def _png_with_filter(pixels, h, w, kind):
    rows = np.asarray(pixels, dtype=np.uint16).reshape(h, w * 3).astype(">u2").view(np.uint8).reshape(h, w * 6)
    out, prev = [], np.zeros(w * 6, dtype=np.int64)
    for y in range(h):
        line = rows[y].astype(np.int64)
        left = np.concatenate([np.zeros(6, dtype=np.int64), line[:-6]])
        upleft = np.concatenate([np.zeros(6, dtype=np.int64), prev[:-6]])
        if kind == 0:
            f = line
        elif kind == 1:
            f = line - left
        elif kind == 2:
            f = line - prev
        elif kind == 3:
            f = line - (left + prev) // 2
        else:
            p = left + prev - upleft
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            f = line - pred
        out.append(bytes([kind]) + (f % 256).astype(np.uint8).tobytes())
        prev = line
    def chunk(k, payload):
        return struct.pack(">I", len(payload)) + k + payload + struct.pack(">I", zlib.crc32(k + payload) & 0xFFFFFFFF)
    return (codecs.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 16, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(b"".join(out))) + chunk(b"IEND", b""))


@pytest.mark.parametrize("kind", [0, 1, 2, 3, 4])
def test_png_reader_handles_every_filter(kind):
    rng = np.random.default_rng(kind)
    px = rng.integers(0, 65536, size=4 * 5 * 3).astype(np.uint16)
    px[0], px[1] = 0, 65535
    h, w, got = codecs.decode_png_rgb16(_png_with_filter(px, 4, 5, kind))
    assert (h, w) == (4, 5) and got.tolist() == px.tolist()


def test_png_and_npy_round_trips_keep_extremes():
    px = np.array([0, 65535, 1] * 6, dtype=np.uint16)
    assert codecs.decode_png_rgb16(codecs.encode_png_rgb16(px, 2, 3))[2].tolist() == px.tolist()
    h, w, got = codecs.decode_npy(codecs.encode_npy(px, 2, 3))
    assert (h, w) == (2, 3) and got.tolist() == px.tolist()
    with pytest.raises(codecs.DecodeError):
        codecs.decode_png_rgb16(b"\x89PNG\r\n\x1a\nbroken")
