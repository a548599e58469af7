"""Random numbers that are a pure function of their keys.

A task that runs again after an executor is lost therefore draws the same numbers again.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from meander.session import pickle_modules_by_value

pickle_modules_by_value(__name__)

# What the random numbers of one move are for.
TICKET, RETURN, TRIALS = range(3)

# The primes of XXH64, and the seed that ``xxhash64`` gives it.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_HASH_SEED = 42


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """64 random bits for each combination of keys."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)


def uniform(*keys: Column | str) -> Column:
    """A double in [0, 1) for each combination of keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * 2.0**-53


def random_bits(*keys: np.ndarray | np.integer) -> np.ndarray:
    """What ``xxhash64`` gives for these 32-bit and 64-bit integers, for use inside tasks."""
    bits = np.array([_HASH_SEED], np.uint64)
    for key in map(np.atleast_1d, keys):
        bits = bits + (_P5 + key.itemsize)
        if key.itemsize == 8:
            bits = (
                _rotate_left(
                    bits ^ _rotate_left(key.view(np.uint64) * _P2, 31) * _P1, 27
                )
                * _P1
                + _P4
            )
        else:
            bits = (
                _rotate_left(bits ^ key.view(np.uint32).astype(np.uint64) * _P1, 23)
                * _P2
                + _P3
            )
        bits = (bits ^ bits >> 33) * _P2
        bits = (bits ^ bits >> 29) * _P3
        bits ^= bits >> 32
    return bits.view(np.int64)


def random_uniforms(*keys: np.ndarray | np.integer) -> np.ndarray:
    """What ``uniform`` gives for these integers, for use inside tasks."""
    return (random_bits(*keys).view(np.uint64) >> 11) * 2.0**-53


def _rotate_left(bits: np.ndarray, by: int) -> np.ndarray:
    return bits << by | bits >> 64 - by
