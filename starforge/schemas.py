"""Schemas of the sales record, the star and the control table.

The sales record has twelve columns; bronze and staging keep them unchanged,
silver adds ``Model_category`` and ``RevPerUnit``.  A :class:`DimensionSpec`
describes one type-1 dimension and a :class:`StarSpec` the whole star, so the
four dimensions share one implementation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The twelve staging columns in their stored order, with their staging types.
STAGING_COLUMNS: list[tuple[str, str]] = [
    ("Branch_ID", "string"),
    ("Dealer_ID", "string"),
    ("Model_ID", "string"),
    ("Revenue", "bigint"),
    ("Units_Sold", "bigint"),
    ("Date_ID", "string"),
    ("Day", "int"),
    ("Month", "int"),
    ("Year", "int"),
    ("BranchName", "string"),
    ("DealerName", "string"),
    ("Product_Name", "string"),
]

STAGING_NAMES: list[str] = [name for name, _ in STAGING_COLUMNS]
STRING_COLUMNS: list[str] = [n for n, t in STAGING_COLUMNS if t == "string"]
NUMERIC_COLUMNS: list[str] = [n for n, t in STAGING_COLUMNS if t != "string"]

_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
          "double": T.DoubleType()}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


STAGING_SCHEMA = struct_of(STAGING_COLUMNS)
RAW_FEED_SCHEMA = struct_of([(n, "string") for n in STAGING_NAMES])
SILVER_COLUMNS = STAGING_COLUMNS + [("Model_category", "string"), ("RevPerUnit", "double")]
SILVER_SCHEMA = struct_of(SILVER_COLUMNS)

CURSOR = "Date_ID"
SEED_MARK = "DT00000"
MARK_COLUMN = "last_load"
CONTROL_SCHEMA = struct_of([(MARK_COLUMN, "string")])

MEASURES = ["Revenue", "Units_Sold"]
RATIO = "RevPerUnit"


@dataclass(frozen=True)
class DimensionSpec:
    """One type-1 dimension: business key, attributes and surrogate key."""

    name: str            # short name, e.g. "branch"
    table: str           # stored table name, e.g. "gold_dim_branch"
    business_key: str    # e.g. "Branch_ID"
    attributes: tuple[str, ...] = ()
    surrogate_key: str = ""
    # Attributes derived from the business key rather than taken from rows.
    derived_from_key: bool = False

    @property
    def columns(self) -> list[str]:
        return [self.business_key, *self.attributes, self.surrogate_key]

    def schema(self) -> T.StructType:
        cols = [(self.business_key, "string")] + [(a, "string") for a in self.attributes]
        cols.append((self.surrogate_key, "bigint"))
        return struct_of(cols)


DIM_MODEL = DimensionSpec("model", "gold_dim_model", "Model_ID", ("Model_category",),
                          "dim_model_key", derived_from_key=True)
DIM_BRANCH = DimensionSpec("branch", "gold_dim_branch", "Branch_ID", ("BranchName",),
                           "dim_branch_key")
DIM_DEALER = DimensionSpec("dealer", "gold_dim_dealer", "Dealer_ID", ("DealerName",),
                           "dim_dealer_key")
DIM_DATE = DimensionSpec("date", "gold_dim_date", "Date_ID", (), "dim_date_key")


@dataclass(frozen=True)
class StarSpec:
    """The star: its dimensions in fact-column order, measures and tables."""

    dimensions: tuple[DimensionSpec, ...] = (DIM_MODEL, DIM_BRANCH, DIM_DEALER, DIM_DATE)
    measures: tuple[str, ...] = ("Revenue", "Units_Sold")
    ratio: str = "RevPerUnit"
    fact_table: str = "gold_factsales"
    control_table: str = "water_table"
    cursor: str = CURSOR
    extra: dict = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        return [d.surrogate_key for d in self.dimensions]

    @property
    def business_keys(self) -> list[str]:
        return [d.business_key for d in self.dimensions]

    @property
    def fact_columns(self) -> list[str]:
        return [*self.measures, self.ratio, *self.keys]

    def fact_schema(self) -> T.StructType:
        cols = [(m, "bigint") for m in self.measures] + [(self.ratio, "double")]
        cols += [(k, "bigint") for k in self.keys]
        return struct_of(cols)

    def dimension(self, name: str) -> DimensionSpec:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(name)


SALES_STAR = StarSpec()
