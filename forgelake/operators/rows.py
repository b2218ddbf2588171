"""Generic row operators: one row per key, insert-if-absent, set differences.

Picking one row per key is an aggregate (``max_by`` over a struct), not a
window: Spark combines rows map-side before the shuffle, so a key holding a
large share of the rows costs one small row per map task instead of one huge
sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _restore(name: str, keys: list[str]) -> Column:
    """A column of the input, from the group key or from the picked row."""
    return F.col(name) if name in keys else F.col("_row")[name].alias(name)


def latest_per_key(df: DataFrame, keys, order: Sequence[Column]) -> DataFrame:
    """Keep, for each distinct key, the row that is greatest by ``order``.

    ``order`` compares as a struct, field by field, NULL below any value.
    Rows tied on every ``order`` field are equal for the caller's purpose;
    which of them survives is then arbitrary.
    """
    keys = _names(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*[_restore(c, keys) for c in df.columns])


def descending_nulls_last(c) -> Column:
    """A sort key on an instant or number that a ``min`` ranks newest first, NULL last."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(-F.unix_micros(col.cast("timestamp")), F.lit(2**63 - 1))


def ascending_nulls_last(c) -> Column:
    """A struct sort key that a ``min`` ranks smallest first, NULL last."""
    col = F.col(c) if isinstance(c, str) else c
    return F.struct(col.isNull(), col)


def first_per_key(df: DataFrame, keys, order: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the row that is least by ``order`` (a struct comparison)."""
    keys = _names(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*[_restore(c, keys) for c in df.columns])


def newest_row_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per non-NULL ``key``: latest ``updated_at`` (NULL oldest), then
    latest ``created_at``, then smallest ``html_url`` (NULL last)."""
    order = [descending_nulls_last("updated_at")]
    if "created_at" in df.columns:
        order.append(descending_nulls_last("created_at"))
    if "html_url" in df.columns:
        order.append(ascending_nulls_last("html_url"))
    return first_per_key(df.filter(F.col(key).isNotNull()), key, order)


def not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def new_rows(incoming: DataFrame, stored: DataFrame, keys, order: Sequence[Column] | None = None) -> DataFrame:
    """Insert-if-absent: incoming rows whose key no stored row has.

    Incoming rows with a NULL key are rejected and repeated keys within the
    batch are collapsed (greatest ``order`` wins, or any identical row).
    Stored keys are first reduced to those the batch holds (a semi join in
    which the batch is the small, build side), so a huge stored table is
    scanned and filtered in place rather than shuffled whole; adaptive
    execution decides at run time whether that build side is broadcast.
    """
    keys = _names(keys)
    batch = incoming.filter(not_null(*keys))
    batch = latest_per_key(batch, keys, order) if order else batch.dropDuplicates(keys)
    seen = (
        stored.select(*keys).filter(not_null(*keys))
        .join(batch.select(*keys), keys, "left_semi")
        .distinct()
    )
    return batch.join(seen, keys, "left_anti").select(*batch.columns)


def merge_rows(stored: DataFrame, incoming: DataFrame, keys, order: Sequence[Column] | None = None) -> DataFrame:
    """The table after an insert-if-absent load: stored rows (each distinct
    row once) plus the new incoming rows; stored rows are never changed."""
    return stored.distinct().unionByName(new_rows(incoming, stored, keys, order))


def multiset_minus(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows incoming ``n`` times and stored ``m`` times appear ``max(n - m, 0)`` times."""
    return incoming.exceptAll(stored.select(*incoming.columns))


def distinct_keys(df: DataFrame, cols) -> DataFrame:
    """The distinct values of ``cols``."""
    return df.select(*_names(cols)).distinct()
