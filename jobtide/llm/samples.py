"""Bounded samples of labelled rows for fitting a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A sample's hash is compared at this resolution.
_STEPS = 1 << 30


def stratified(df: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each value of `label` (all, where there are fewer), chosen by a hash of `key`.

    The expected size is `per_label` times the number of label values, whatever
    the size of `df`.  Rows without a label are left out.
    """
    counts = {r[0]: r[1] for r in df.filter(F.col(label).isNotNull()).groupBy(label).count().collect()}
    keep: Column = F.lit(False)
    own = F.pmod(F.xxhash64(F.lit(11), F.col(key)), F.lit(_STEPS))
    for value, n in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (own < int(min(1.0, per_label / n) * _STEPS)))
    return df.filter(keep)
