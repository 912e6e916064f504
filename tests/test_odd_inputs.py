"""One odd input must not stop a job or bend its result. All inputs are made up for the tests."""

from __future__ import annotations

import random
import struct

import pytest

from patchframe.functions.json_text import is_object
from patchframe.operators.metrics import score_histogram
from patchframe.sources.codecs import DecodeError, decode_tiff_u16
from patchframe.sources.metadata import utc_time


def test_times_of_another_form_are_null(spark):
    rows = spark.createDataFrame([("2020-01-31 10:20",), ("yesterday",), (None,)], "t string")
    found = [r[0] for r in rows.select(utc_time(rows.t, "yyyy-MM-dd HH:mm").cast("string")).collect()]
    assert found[0] is not None and found[1:] == [None, None]


def test_text_after_an_object_is_not_json(spark):
    texts = ['{"a": 1}\n', '{"a": 1} xyz', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "[1]", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    assert [r[0] for r in rows.select(is_object(rows.t)).collect()] == [True] + [False] * 6


@pytest.mark.parametrize("score", [0.001, 0.5, 0.999])
def test_a_single_score_falls_into_the_middle_bin(spark, score):
    rows = spark.createDataFrame([("m", "TEST", "p", 1, score)],
                                 "model string, set string, image_prefix string, label int, probability double")
    assert [r["bin"] for r in score_histogram(rows).collect() if r["n"]] == [6]


def test_damaged_tiff_files_raise_decode_errors_only():
    tags = [(256, 3, 1, 4), (257, 3, 1, 4), (258, 3, 1, 16), (259, 3, 1, 1), (273, 4, 1, 100), (277, 3, 1, 1),
            (279, 4, 1, 32)]
    body = b"II" + struct.pack("<HIH", 42, 8, len(tags)) + b"".join(
        struct.pack("<HHII", *tag) for tag in tags)
    whole = body.ljust(100, b"\0") + bytes(range(32))
    assert decode_tiff_u16(whole)[:2] == (4, 4)
    chance = random.Random(1)
    for _ in range(5000):
        damaged = bytearray(whole)
        for _ in range(chance.randint(1, 3)):
            damaged[chance.randrange(len(damaged))] = chance.choice([0, 1, 3, 255])
        try:
            decode_tiff_u16(bytes(damaged))
        except DecodeError:
            pass
