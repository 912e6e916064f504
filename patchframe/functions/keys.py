"""Patch keys and paths as column expressions.

A patch key (``image_prefix``) is ``<product>_<row>_<col>`` where the product is
the first three ``_`` fields, one satellite acquisition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AUGMENTATION_SUFFIXES = ["", "_flip", "_rotate", "_flip_and_rotate"]
BANDS = ["B02", "B03", "B04"]


def file_name(path: Column) -> Column:
    """Last '/' segment of a path."""
    return F.try_element_at(F.split(path, "/"), F.lit(-1))


def parent_dir(path: Column) -> Column:
    """Name of the directory holding the file: the patch key for archive files."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def is_junk(path: Column) -> Column:
    """True for macOS resource-fork files, whose name starts with '._'."""
    return file_name(path).startswith("._")


def key_from_metadata_name(path: Column) -> Column:
    """Patch key from a metadata file name: the name without '_labels_metadata.json'."""
    return F.regexp_replace(file_name(path), "_labels_metadata\\.json$", "")


def key_from_uri(uri: Column) -> Column:
    """Last URI segment without '.png'; augmentation suffixes stay."""
    return F.regexp_replace(file_name(uri), "\\.png$", "")


def original_key_from_uri(uri: Column) -> Column:
    """Key of the original patch behind an augmented PNG URI."""
    return F.regexp_replace(key_from_uri(uri), "(_flip_and_rotate|_flip|_rotate)$", "")


def band_code(path: Column) -> Column:
    """Band code of a raster file: the name part after the last '_' and before '.tif'."""
    return F.regexp_extract(file_name(path), "_([^_]*)\\.tif$", 1)


def product_of(key: Column) -> Column:
    """Acquisition product of a patch key: its first three '_' fields."""
    return F.regexp_extract(key, "^([^_]*_[^_]*_[^_]*)_", 1)


def png_uri(key: Column, root: str) -> Column:
    """PNG URI of a patch below ``root``."""
    return F.concat(F.lit(root.rstrip("/") + "/"), key, F.lit(".png"))


def band_path(key: Column, root: str, band: str) -> Column:
    """Raster path of one band of a patch in the archive layout."""
    return F.concat(F.lit(root.rstrip("/") + "/"), key, F.lit("/"), key, F.lit(f"_{band}.tif"))
