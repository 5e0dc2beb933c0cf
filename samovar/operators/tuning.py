"""Choosing model settings by successive halving."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts that keys are hashed to; a round reads a number of them.
PARTS = 1 << 16


def share_of(rows: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """All rows of about ``share`` of the keys; a larger share holds every row of a smaller one."""
    part = F.pmod(F.xxhash64(F.lit("share"), *keys), F.lit(PARTS))
    return rows.where(part < int(share * PARTS)) if share < 1 else rows


def successive_halving(settings: Sequence[dict], rows: DataFrame, keys: Sequence[str],
                       error: Callable[[dict, DataFrame], float]) -> list[tuple[int, float, dict, float]]:
    """Try all settings on few rows, then the better half of them on twice as many, until one is left.

    ``error(setting, rows)`` fits on ``rows`` and returns the validation error.
    Each round costs about as much as the one before, and the last one, which
    decides between two settings, reads all rows.  A round reads the rows of
    whole ``keys``.  Settings with equal errors keep their order, and one whose
    error is not a number comes last.

    Returns (round, share of the keys, setting, error) for every fit, rounds in
    order and the best setting of each round first; the last round's first is the choice.
    """
    rounds = max(1, (len(settings) - 1).bit_length())
    tried, left = [], list(settings)
    for number in range(1, rounds + 1):
        share = 0.5 ** (rounds - number)
        part = share_of(rows, keys, share)
        errors = [error(s, part) for s in left]
        ranked = sorted(range(len(left)), key=lambda i: (errors[i] != errors[i], errors[i]))
        tried += [(number, share, left[i], errors[i]) for i in ranked]
        left = [left[i] for i in ranked[:(len(left) + 1) // 2]]
    return tried
