"""Seeded pseudo-random numbers as pure column expressions.

A draw is a hash of a seed label and the row's identity, so it does not depend
on partitioning, task order or retries: rerunning a job on the same input gives
the same rows. Each operator uses its own seed label so that, for example, a
sample and the split of that sample are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: str, *cols) -> Column:
    """64-bit hash of a seed label and key columns (signed long)."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_uniform(seed: str, *cols) -> Column:
    """Uniform double in [0, 1) from the top 53 bits of :func:`seeded_hash`."""
    return F.shiftrightunsigned(seeded_hash(seed, *cols), 11).cast("double") / float(1 << 53)


def seeded_int(seed: str, modulus, *cols) -> Column:
    """Integer in [0, modulus) drawn from :func:`seeded_hash`."""
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.shiftrightunsigned(seeded_hash(seed, *cols), 1), m.cast("long"))
