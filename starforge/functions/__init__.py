"""Column expressions built only from ``pyspark.sql.functions``.

Everything here stays inside the JVM and whole-stage code generation; no
Python runs per row.
"""

from starforge.functions.columns import (
    csv_fields,
    latest_value,
    prefix_before,
    ratio,
    strict_integer,
    trim_spaces_to_null,
)

__all__ = ["csv_fields", "latest_value", "prefix_before", "ratio", "strict_integer",
           "trim_spaces_to_null"]
