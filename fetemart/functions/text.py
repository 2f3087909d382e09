"""Column expressions for cleaning free text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    nullif,
    replace,
    when,
)

UNKNOWN = "Unknown"

# Spreadsheet cells come padded with spaces and control characters: U+0000 to U+0020.
_PADDING = "".join(map(chr, range(0x21)))
NON_PADDING_PATTERN = r"[^\x00-\x20]"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def trim_padding(text: Column | str) -> Column:
    """Trim leading and trailing padding."""
    return btrim(text, lit(_PADDING))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only padding."""
    text = as_column(text)
    return text.isNull() | ~text.rlike(NON_PADDING_PATTERN)


def blank_to_null(text: Column | str) -> Column:
    """Replace blank text with null."""
    return when(~is_blank(text), as_column(text))


def default_if_blank(text: Column | str, default: str = UNKNOWN) -> Column:
    """Replace blank text with ``default``."""
    return when(is_blank(text), default).otherwise(as_column(text))


def default_if_null(text: Column | str, default: str = UNKNOWN) -> Column:
    """Replace null with ``default``, leaving empty strings unchanged."""
    return coalesce(text, lit(default))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase text for use as a grouping key. Blank text becomes null."""
    return nullif(lower(trim_padding(text)), lit(""))


def remove_quotes(text: Column | str) -> Column:
    """Remove all double quotes."""
    return replace(text, lit('"'))


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit row hash to shuffle instead of the full text. Nulls and empty strings hash differently."""
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return expr(f"xxhash64({seed}, {hash_args})")


def format_percent(value: Column | str) -> Column:
    """Format an already rounded number as a percentage for dashboards, such as ``12.5%``."""
    return concat(as_column(value).cast("string"), lit("%"))
