"""Silver enrichment and opt-in cleansing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import prefix_before, ratio, trim_spaces_to_null
from starforge.schemas import SILVER_COLUMNS, STAGING_NAMES, STRING_COLUMNS


def enrich(df: DataFrame) -> DataFrame:
    """Append ``Model_category`` and ``RevPerUnit`` to every staged row.

    The twelve staging columns pass unchanged; no row is dropped.
    """
    return df.select(
        *[F.col(c) for c in STAGING_NAMES],
        prefix_before("Model_ID").alias("Model_category"),
        ratio("Revenue", "Units_Sold").alias("RevPerUnit"),
    )


def standardize(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Trim U+0020 spaces from text columns and turn blanks into NULL.

    Inner spaces, case and Unicode form are kept; other columns pass unchanged.
    Applying it twice gives the same rows as once.
    """
    targets = set(cols or STRING_COLUMNS)
    return df.select(*[trim_spaces_to_null(c).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


SILVER_NAMES = [n for n, _ in SILVER_COLUMNS]
