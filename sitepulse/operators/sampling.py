"""Deterministic sampling based on row hashes, reproducible across retries and reruns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.workspace import checkpoint


def uniform_draw(columns: Sequence[str], seed: int) -> Column:
    """Hash ``seed`` and ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def sample_exactly(
    df: DataFrame,
    id_col: str,
    size: int,
    seed: int = 1,
    census: DataFrame | None = None,
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest hash values, prefiltering so that only about ``2 * size`` rows
    are sorted. The sampling fraction is based on the row count of ``census``, which defaults to
    ``df`` but can be a superset that is cheaper to scan.
    """
    hash_value = uniform_draw([id_col], seed)
    fraction = 2 * size / max((df if census is None else census).count(), 1)
    while True:
        sample = checkpoint(
            df.filter(hash_value < fraction).orderBy(hash_value, id_col).limit(size)
        )
        if fraction >= 1 or sample.count() == size:
            return sample
        fraction *= 2
