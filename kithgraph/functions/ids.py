"""Parsing and formatting of user ids and id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an id: ASCII digits, with an optional sign and surrounding spaces.
_ID_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def empty_id_array() -> Column:
    """Return an empty array of ids."""
    return F.array().cast("array<bigint>")


def parse_id(text: Column) -> Column:
    """Parse ``text`` as an id, returning null if it is malformed or overflows 64 bits."""
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def split_id_list(text: Column) -> Column:
    """Parse comma-separated ids in order. Null or empty text gives an empty array; any malformed id gives null."""
    ids = F.split(text, ",").try_cast("array<bigint>")
    is_valid = ~text.rlike("[^0-9,+ -]") & ~F.exists(ids, F.isnull)
    return F.when(text.isNull() | (text == ""), empty_id_array()).when(is_valid, ids)


def sanitize_id_list(text: Column) -> Column:
    """Keep only ASCII digits and commas, then strip trailing commas. Note that this removes minus signs."""
    return F.rtrim(F.regexp_replace(text, "[^0-9,]", ""), F.lit(","))


def format_id_list(ids: Column | str, separator: str = ",") -> Column:
    """Format an array of ids as delimited decimal text."""
    column = F.col(ids) if isinstance(ids, str) else ids
    return F.array_join(column.cast("array<string>"), separator)
