"""Repeatable pseudo-random numbers as Spark columns.

``rand()`` and ``sample()`` depend on how rows fall into partitions, so a rerun
on a different cluster picks different rows. Every random choice in the library
instead hashes the row's key: ``u(key, salt)`` is the first 8 hex digits of the
lower-case MD5 of ``'<seed>:<salt>:<key>'`` read as an integer and divided by
2^32. It is uniform on [0, 1), the same in every engine that has MD5, and
independent between salts, so sampling and splitting never correlate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def u(key, salt, seed: int = 0) -> Column:
    """Seeded uniform hash of ``key`` under ``salt``; ``key`` and ``salt`` may be columns."""
    text = F.concat(F.lit(f"{seed}:"), _as_col(salt).cast("string"), F.lit(":"), _as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def u_sql(key_sql: str, salt: str, seed: int = 0) -> str:
    """The same hash as a Spark SQL expression, for ``selectExpr`` and SQL views."""
    return (f"cast(conv(substr(md5(concat('{seed}:{salt}:', {key_sql})), 1, 8), 16, 10) as bigint)"
            f" / {TWO_POW_32}d")
