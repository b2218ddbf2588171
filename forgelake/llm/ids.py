"""Whole-number ids in pandas batches, where a single NULL would turn all of them into floats."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def id_columns(name: str) -> list[Column]:
    """An id column without NULLs, and ``no_id``, which tells where they were."""
    return [F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(name), F.col(name).isNull().alias("no_id")]


def nullable_ids(values: np.ndarray, missing: np.ndarray) -> pd.array:
    """Ids with NULLs, exact at any size."""
    return pd.arrays.IntegerArray(np.array(values, dtype=np.int64), np.array(missing, dtype=bool))


def restore_ids(batch: pd.DataFrame, name: str) -> None:
    """Put the NULLs back into a batch of ``id_columns``."""
    batch[name] = nullable_ids(batch[name].to_numpy(), batch.pop("no_id").to_numpy())
