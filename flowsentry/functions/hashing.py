"""Repeatable randomness independent of partitioning.

Every random choice (sampling, balancing, splitting, synthetic noise) draws
from a hash of the seed, a per-step salt and the row identity, so the same
seed gives the same choice however the data is partitioned or re-run after a
lost executor.

``key`` is the first 13 hex digits of md5("<seed>:<salt>:<row id>") read as
an integer in [0, 2^52); ``uniform`` maps it into the open interval (0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BITS = 52


def row_identity(*cols: str | Column) -> Column:
    """A text identity for a row from its id columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat_ws("\u0001", *[p.cast("string") for p in parts])


def key(seed: int, salt: str, identity: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), identity))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def uniform(seed: int, salt: str, identity: Column) -> Column:
    return (key(seed, salt, identity).cast("double") + F.lit(0.5)) / F.lit(float(2 ** KEY_BITS))
