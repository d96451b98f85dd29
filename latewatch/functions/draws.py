"""Deterministic random values derived from a seed, a row key and a stream name.

Unlike `rand(seed)`, these do not depend on partitioning, so every row gets the same values across
reruns, task retries and cluster sizes. Streams with different names are independent.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bigint(key: Column | str, stream: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample a uniformly distributed bigint."""
    return F.xxhash64(F.lit(f"{seed}:{stream}"), key, F.lit(stream))


def uniform(key: Column | str, stream: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bigint(key, stream, seed), 12) + 0.5) / 2.0**52


def uniform_integer(
    key: Column | str, stream: str, low: int, high: int, seed: int = DEFAULT_SEED
) -> Column:
    """Sample an integer uniformly from `low` to `high`, inclusive."""
    return F.pmod(random_bigint(key, stream, seed), F.lit(high - low + 1)) + low


def normal(
    key: Column | str, stream: str, mean: float, stddev: float, seed: int = DEFAULT_SEED
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(key, f"{stream}/radius", seed)))
    return mean + stddev * radius * F.cos(
        2 * math.pi * uniform(key, f"{stream}/angle", seed)
    )


def beta(
    key: Column | str, stream: str, a: int, b: int, seed: int = DEFAULT_SEED
) -> Column:
    """Sample from a beta distribution with integer shape parameters, as the a-th smallest of a + b - 1 uniform samples."""
    return F.sort_array(
        F.array(*(uniform(key, f"{stream}/{i}", seed) for i in range(a + b - 1)))
    )[a - 1]


def clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))
