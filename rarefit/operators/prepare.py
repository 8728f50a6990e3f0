"""From the delivered table to modelling rows.

* ``lowercase_columns``: lower-case every name, refusing collisions.
* ``transactions``: one row per ``txn_id`` (re-delivered copies are exact
  copies, so any one of them stands for all), with names lower-cased and the
  label cast to 0/1.
* ``complete_rows``: transactions whose label and every feature are present
  (neither null nor NaN) - the rows every model is fitted and scored on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit import FEATURES
from rarefit.functions.columns import all_present, cast_label


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case; raise if two names collide."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide once lower-cased")
        seen[low] = original
    return df.toDF(*lowered)


def transactions(raw: DataFrame, id_col: str = "txn_id", label_source: str = "class") -> DataFrame:
    """Distinct transactions with lower-case names and an int ``label``.

    Copies of a ``txn_id`` are identical, so keeping any one is exact.  The
    de-duplication is one hash aggregate on the id with a map-side partial
    step; later projections prune the columns it carries.
    """
    df = lowercase_columns(raw).withColumn("label", cast_label(F.col(label_source)))
    # The label is cast before de-duplicating: when later steps need only
    # numbers, the string column is pruned and the aggregate can hash.
    return df.dropDuplicates([id_col])


def complete_rows(
    txns: DataFrame,
    features: Sequence[str] = FEATURES,
    id_col: str = "txn_id",
    label: str = "label",
) -> DataFrame:
    """``id, features..., label`` for rows with the label and all features present."""
    return txns.filter(F.col(label).isNotNull() & all_present(features)).select(
        id_col, *features, label
    )


def feature_rows(txns: DataFrame, features: Sequence[str] = FEATURES, id_col: str = "txn_id") -> DataFrame:
    """``id, features...`` for rows with all features present; labels ignored."""
    return txns.filter(all_present(features)).select(id_col, *features)
