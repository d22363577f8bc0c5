"""Random draws that depend on a row's identity alone.

``rand()`` and ``sampleBy`` depend on partitioning and row order, so a retried task or a compacted
table changes the sample. A hash of the row's id gives the same draw wherever the row is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from airgrade.layout import SEED

_DOUBLE_BITS = 53


def random_sort_key(
    id_columns: Sequence[str], purpose: str, seed: int = SEED
) -> Column:
    """A 64-bit number that puts ids in random order. Different purposes are independent."""
    return xxhash64(lit(seed), lit(purpose), *id_columns)


def uniform_draw(id_columns: Sequence[str], purpose: str, seed: int = SEED) -> Column:
    """A number spread evenly over [0, 1)."""
    key = random_sort_key(id_columns, purpose, seed)
    return shiftrightunsigned(key, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def portable_draw(id_column: str, seed: int = SEED) -> Column:
    """A slower draw from [0, 1) that any system with MD5 can reproduce from ``seed:id``."""
    digest = md5(concat(lit(f"{seed}:"), col(id_column).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def fold_number(id_columns: Sequence[str], folds: int, seed: int = SEED) -> Column:
    """One of ``folds`` equally likely cross-validation folds, counted from 0."""
    return (uniform_draw(id_columns, "fold", seed) * folds).cast("int")


def split_name(is_train: Column) -> Column:
    """``train`` or ``holdout``."""
    return when(is_train, "train").otherwise("holdout")
