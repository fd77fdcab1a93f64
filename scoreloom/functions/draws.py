"""Deterministic pseudo-random values derived from a hash of the row key.

Unlike ``rand``, the results are stable across repartitioning and task
retries.
"""

from scoreloom.functions.sql import text

DEFAULT_SEED = 42


def random_bits(key: str, salt: str, seed: int) -> str:
    """Return 64 pseudo-random bits. Different salts produce independent values."""
    return f"xxhash64({seed}, {text(salt)}, {key})"


def random_choice(key: str, salt: str, seed: int, num_choices: int) -> str:
    """Return a pseudo-random integer in ``[1, num_choices]``."""
    return f"(pmod({random_bits(key, salt, seed)}, {num_choices}) + 1)"


def random_fraction(key: str, salt: str, seed: int) -> str:
    """Return a pseudo-random double in ``[0, 1)``."""
    return f"(shiftrightunsigned({random_bits(key, salt, seed)}, 11) / {2**53}D)"
