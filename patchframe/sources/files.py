"""File exports and readers for image tables: NPY, 16-bit PNG, band-blob tables, archives.

Exports turn each image row into a (name, content) row with an Arrow batch
function and hand it to ``writers.write_files``; readers list files with
Spark's ``binaryFile`` source and decode them in Arrow batches. Archive shards
are streamed member by member inside one task each, because a gzip stream
cannot be split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.functions.keys import BANDS, file_name
from patchframe.operators.images import _rows, list_column
from patchframe.session import few_images, limit_batches_for_images
from patchframe.sources import codecs
from patchframe.sources.rasters import IMAGE_COLUMNS

FILE_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("content", T.BinaryType())])
DECODED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("image_prefix", T.StringType()),
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("bands", T.ArrayType(T.StringType())), T.StructField("pixels", T.ArrayType(T.IntegerType())),
    T.StructField("reason", T.StringType()),
])
ENCODED_SCHEMA = T.StructType(
    [T.StructField("image_name", T.StringType()), T.StructField("height", T.IntegerType()),
     T.StructField("width", T.IntegerType())]
    + [T.StructField(f"{b}_bytes", T.BinaryType()) for b in BANDS])


def _encode_files(encoder, suffix: str):
    def run(batches):
        for batch in few_images(batches):
            keys = batch.column(batch.schema.get_field_index("image_prefix")).to_pylist()
            hs = batch.column(batch.schema.get_field_index("height")).to_pylist()
            ws = batch.column(batch.schema.get_field_index("width")).to_pylist()
            arrays = _rows(batch)
            names, contents = [], []
            for key, h, w, px in zip(keys, hs, ws, arrays):
                names.append(f"{key}{suffix}")
                contents.append(encoder(px, h, w))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(contents, pa.binary())],
                                             names=["name", "content"])
    return run


def npy_files(images: DataFrame) -> DataFrame:
    """(name, content): one '<image_prefix>.npy' uint16 (height, width, 3) array per image."""
    return images.select("image_prefix", "height", "width", "pixels").mapInArrow(
        _encode_files(codecs.encode_npy, ".npy"), FILE_SCHEMA)


def png16_files(images: DataFrame) -> DataFrame:
    """(name, content): one '<image_prefix>.png' lossless 16-bit RGB PNG per image (B02, B03, B04)."""
    return images.select("image_prefix", "height", "width", "pixels").mapInArrow(
        _encode_files(codecs.encode_png_rgb16, ".png"), FILE_SCHEMA)


def _decode_files(decoder, suffix: str):
    def run(batches):
        for batch in few_images(batches):
            paths = batch.column(batch.schema.get_field_index("path")).to_pylist()
            contents = batch.column(batch.schema.get_field_index("content")).to_pylist()
            keys, hs, ws, bands, px, reasons = [], [], [], [], [], []
            for path, content in zip(paths, contents):
                name = path.rsplit("/", 1)[-1]
                keys.append(name[:-len(suffix)] if name.endswith(suffix) else name)
                try:
                    h, w, values = decoder(content)
                    if values.size != h * w * len(BANDS):
                        raise codecs.DecodeError("not a three-band image")
                    hs.append(h); ws.append(w); bands.append(list(BANDS)); px.append(values); reasons.append(None)
                except codecs.DecodeError as err:
                    hs.append(None); ws.append(None); bands.append(None); px.append(None); reasons.append(str(err))
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(keys, pa.string()), pa.array(hs, pa.int32()),
                 pa.array(ws, pa.int32()), pa.array(bands, pa.list_(pa.string())), list_column(px, pa.int32()),
                 pa.array(reasons, pa.string())], names=[f.name for f in DECODED_SCHEMA.fields])
    return run


def _read_binary(spark: SparkSession, root: str, glob: str) -> DataFrame:
    limit_batches_for_images(spark)
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .load(root))


def read_npy_images(spark: SparkSession, root: str) -> DataFrame:
    """NPY files below ``root`` to image rows (plus path and a reason for unreadable files)."""
    return _read_binary(spark, root, "*.npy").select("path", "content").mapInArrow(
        _decode_files(codecs.decode_npy, ".npy"), DECODED_SCHEMA)


def read_png16_images(spark: SparkSession, root: str) -> DataFrame:
    """16-bit RGB PNG files below ``root`` to image rows (plus path and a reason)."""
    return _read_binary(spark, root, "*.png").select("path", "content").mapInArrow(
        _decode_files(codecs.decode_png_rgb16, ".png"), DECODED_SCHEMA)


def _encode_bands(batches):
    for batch in few_images(batches):
        keys = batch.column(batch.schema.get_field_index("image_prefix")).to_pylist()
        hs = batch.column(batch.schema.get_field_index("height")).to_pylist()
        ws = batch.column(batch.schema.get_field_index("width")).to_pylist()
        arrays = _rows(batch)
        blobs = [[] for _ in BANDS]
        for px in arrays:
            planes = px.reshape(-1, len(BANDS))
            for c in range(len(BANDS)):
                blobs[c].append(codecs.band_blob(planes[:, c]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array(hs, pa.int32()), pa.array(ws, pa.int32())]
            + [pa.array(b, pa.binary()) for b in blobs], names=[f.name for f in ENCODED_SCHEMA.fields])


def encode_image_table(images: DataFrame) -> DataFrame:
    """Stored form: image_name, height, width and one uint16 little-endian blob per band."""
    return images.select("image_prefix", "height", "width", "pixels").mapInArrow(_encode_bands, ENCODED_SCHEMA)


def _decode_bands(batches):
    for batch in few_images(batches):
        cols = batch.to_pydict()
        px = []
        for i in range(batch.num_rows):
            planes = [codecs.blob_band(cols[f"{b}_bytes"][i]) for b in BANDS]
            px.append(np.stack(planes, axis=1).reshape(-1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols["image_name"], pa.string()), pa.array(cols["height"], pa.int32()),
             pa.array(cols["width"], pa.int32()), pa.array([list(BANDS)] * batch.num_rows, pa.list_(pa.string())),
             list_column(px, pa.int32())], names=IMAGE_COLUMNS)


def write_image_table(images: DataFrame, path: str) -> None:
    """Write the compressed (zstd Parquet) band-blob image table."""
    encode_image_table(images).write.mode("overwrite").option("compression", "zstd").parquet(path)


def read_image_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a band-blob image table back to image rows, channel order B02, B03, B04."""
    schema = T.StructType([T.StructField(c, t) for c, t in zip(
        IMAGE_COLUMNS, [T.StringType(), T.IntegerType(), T.IntegerType(), T.ArrayType(T.StringType()),
                        T.ArrayType(T.IntegerType())])])
    return spark.read.parquet(path).mapInArrow(_decode_bands, schema)


ARCHIVE_SCHEMA = T.StructType([T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
                               T.StructField("modified_at", T.TimestampType()),
                               T.StructField("content", T.BinaryType()), T.StructField("reason", T.StringType())])
MEMBER_BATCH_BYTES = 32 << 20


def _archive_members(path: str):
    """The files of one archive as rows of ARCHIVE_SCHEMA; where it cannot be read on, a last row says why."""
    import tarfile
    import zlib
    from patchframe.sources.writers import _filesystem
    filesystem, local = _filesystem(path)
    archive = path.rsplit("/", 1)[-1]
    try:
        with filesystem.open_input_stream(local, compression=None) as raw, tarfile.open(fileobj=raw, mode="r|*") as tar:
            for info in tar:
                if info.isfile():
                    yield archive, info.name, round(info.mtime * 1_000_000), tar.extractfile(info).read(), None
    except (tarfile.TarError, EOFError, zlib.error, OSError) as err:
        yield archive, None, None, None, f"unreadable archive: {err}"


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    archives, members, times, contents, reasons = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(archives, pa.string()), pa.array(members, pa.string()), pa.array(times, pa.timestamp("us", "UTC")),
         pa.array(contents, pa.binary()), pa.array(reasons, pa.string())], names=ARCHIVE_SCHEMA.fieldNames())


def _unpack(batches):
    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows, size = [], 0
            for row in _archive_members(path):
                rows.append(row)
                size += len(row[3] or b"")
                if size >= MEMBER_BATCH_BYTES:
                    yield _to_batch(rows)
                    rows, size = [], 0
            if rows:
                yield _to_batch(rows)


def unpack_archives(listing: DataFrame) -> DataFrame:
    """The members of the tar and tar.gz archives in ``listing`` (column ``path``), one task per archive.

    Columns: archive, member, modified_at, content, reason. Each archive is
    streamed by the task that owns it and members are emitted in batches of
    about 32 MiB, so a large one never sits in memory whole. An archive that
    breaks off gives the members before the break and a row with the reason.
    """
    return listing.select("path").repartitionByRange(max(1, listing.count()), "path").mapInArrow(_unpack, ARCHIVE_SCHEMA)


def ingest_archives(spark: SparkSession, root: str, glob: str = "*.tar*") -> DataFrame:
    """Unpack tar / tar.gz shards below ``root`` into (archive, member, content); a broken one stops the job."""
    unpacked = unpack_archives(_read_binary(spark, root, glob))
    return unpacked.select("archive", F.coalesce("member", F.raise_error(F.concat_ws(": ", "archive", "reason"))
                                                 .cast("string")).alias("member"), "content")


def publish_plan(band_files: DataFrame, metadata: DataFrame) -> DataFrame:
    """Where each raw patch file goes when published, with its bytes (latest version per path).

    Band TIFFs of B02/B03/B04 go to 'tiff/<patch>/<file>' as 'image/tiff';
    metadata JSON goes to 'json_metadata/<file>' as 'application/json'.
    Junk '._*' files and other bands are skipped.
    """
    from patchframe.functions.keys import is_junk, parent_dir
    bands = band_files.select(F.col("path").alias("source_path"), "modified_at", "content")
    meta = metadata.select(F.col("file_path").alias("source_path"), "modified_at",
                           F.encode(F.col("content"), "UTF-8").alias("content"))
    files = bands.unionByName(meta).where(~is_junk(F.col("source_path")))
    latest = files.groupBy("source_path").agg(F.max_by("content", "modified_at").alias("content"),
                                              F.max("modified_at").alias("modified_at"))
    name = file_name(F.col("source_path"))
    stem = F.regexp_replace(name, "\\.[^.]*$", "")
    is_band = name.endswith(".tif") & (stem.endswith("B02") | stem.endswith("B03") | stem.endswith("B04"))
    is_json = name.endswith(".json")
    dest = F.when(is_band, F.concat(F.lit("tiff/"), parent_dir(F.col("source_path")), F.lit("/"), name)) \
        .when(is_json, F.concat(F.lit("json_metadata/"), name))
    ctype = F.when(is_band, F.lit("image/tiff")).when(is_json, F.lit("application/json"))
    return latest.select("source_path", dest.alias("destination"), ctype.alias("content_type"),
                         F.octet_length("content").cast("bigint").alias("bytes"), "modified_at", "content") \
        .where(F.col("destination").isNotNull())
