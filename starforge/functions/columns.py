"""Scalar column expressions of the sales pipeline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range of each integer staging type, as text-free numeric bounds.
_INTEGER_TYPES = {"bigint": "bigint", "int": "int"}

# One CSV field after its separating comma: a quoted field (a doubled quote
# stands for one quote) that ends at a comma or the end of the line, or else
# any run of non-commas.  The line is matched with a comma put in front, so
# every match starts at a separator and none is empty.
_CSV_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_before(c: Column | str, sep: str = "-") -> Column:
    """Text before the first ``sep``: the whole value without one, NULL for NULL."""
    return F.substring_index(_col(c), sep, 1)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as an unrounded double; NULL for a NULL or zero divisor.

    ``try_divide`` never fails, so the result does not depend on ANSI mode.
    """
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def strict_integer(c: Column | str, type_name: str) -> Column:
    """Convert text to ``bigint`` or ``int`` without truncation.

    The text, with surrounding spaces removed, must be an optional sign and
    ASCII digits whose value fits the type.  Anything else (``1.5``, ``1e6``,
    ``N/A``, ``7,250,000``, an overflow) yields NULL; NULL stays NULL.
    """
    target = _INTEGER_TYPES[type_name]
    text = F.trim(_col(c).cast("string"))
    shaped = text.rlike(r"^[+-]?[0-9]+\z")
    return F.when(shaped, text.try_cast(target)).cast(target)


def trim_spaces_to_null(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its fields (an array of strings).

    Fields are separated by commas outside double quotes.  A quoted field loses
    its enclosing quotes and each doubled quote becomes one quote.  An empty
    field becomes NULL; all other text is kept exactly.  A line without a quote is
    cut at its commas, which is much quicker.
    """
    text = _col(line)
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)

    fields = F.when(text.contains('"'), F.transform(raw, unquote)).otherwise(F.split(text, ","))
    return F.transform(fields, lambda f: F.nullif(f, F.lit("")))


def latest_value(order: Column | str, value: Column | str) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order``.

    Ties on ``order`` go to the greatest ``value`` with NULL lowest, which is
    exactly the ordering of ``max`` over a struct of both.
    """
    return F.max(F.struct(_col(order).alias("o"), _col(value).alias("v")))["v"]
