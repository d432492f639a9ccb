"""Deterministic pseudo-random numbers derived by hashing row keys.

Each value depends only on its salt, seed and keys. Unlike ``rand``, it is therefore guaranteed to
be stable across repartitioning and task retries.
"""

from __future__ import annotations

from loanloom.functions.sql import literal


def random_bits(salt: str, seed: int, *keys: str) -> str:
    """Return a uniform 64-bit integer. Different salts give independent values."""
    return f"xxhash64({literal(f'{salt}:{seed}')}, {', '.join(keys)})"


def uniform(salt: str, seed: int, *keys: str) -> str:
    """Return a uniform double in [0, 1)."""
    return f"(shiftrightunsigned({random_bits(salt, seed, *keys)}, 11) / {2**53}D)"


def choice(count: int, salt: str, seed: int, *keys: str) -> str:
    """Return a uniform integer from 0 to ``count - 1``."""
    return f"pmod({random_bits(salt, seed, *keys)}, {count})"


def gaussian(salt: str, seed: int, *keys: str) -> str:
    """Return a standard normal value using the Box-Muller transform."""
    radius = f"sqrt(-2 * ln(1 - {uniform(f'{salt} radius', seed, *keys)}))"
    return f"({radius} * cos(2 * pi() * {uniform(f'{salt} angle', seed, *keys)}))"
