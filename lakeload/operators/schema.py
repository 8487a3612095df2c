"""Schema alignment of an incoming frame to a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def align_to(df: DataFrame, stored: StructType, keep_unknown: bool = True) -> DataFrame:
    """Cast ``df`` to the stored column types, in stored order.

    Stored columns missing from ``df`` become NULL of the stored type; values that do not
    convert become NULL (``try_cast``). Columns the stored table does not know are kept at
    the end when ``keep_unknown`` (the table's schema then grows on append).
    """
    have = set(df.columns)
    cols = [
        (F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in stored.fields
    ]
    known = {f.name for f in stored.fields}
    extra = [F.col(c) for c in df.columns if c not in known] if keep_unknown else []
    return df.select(*cols, *extra)
