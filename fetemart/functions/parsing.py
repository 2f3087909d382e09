"""Parsers that convert spreadsheet cells to typed values.

Each parser ignores padding and returns null for malformed input. Spark's casts are too permissive
(``1.5E3``, ``+7``, ``2024-1``), so the text is first validated against a regex. Results do not depend
on ANSI mode or the session time zone.
"""

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr

from fetemart.functions.text import NON_PADDING_PATTERN

NUMBER_TYPE = "decimal(12,2)"

_MONTH_NAMES = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

# Regex patterns for the supported cell formats.
_ID_PATTERN = r"[0-9]{1,18}"
_COUNT_PATTERN = r"-?[0-9]{1,9}"
_NUMBER_PATTERN = r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_MONTH_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}"
_ISO_DATE_PATTERN = _MONTH_PATTERN + r"-[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = _ISO_DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_SHEET_TIMESTAMP_PATTERN = (
    r"[A-Za-z]{3} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z]+ "
    + _YEAR_PATTERN
)


class Parser:
    """Parser for one cell format. Call it with a column name to get the parsed column.

    Parsers are SQL templates so that a whole sheet can be parsed in one ``selectExpr``, avoiding
    hundreds of calls into the JVM.
    """

    def __init__(self, template: Callable[[str], str]):
        self.template = template
        update_wrapper(self, template)

    def sql(self, column: str) -> str:
        """Return the SQL expression that parses the column."""
        return self.template(f"`{column}`")

    def __call__(self, column: str) -> Column:
        return expr(self.sql(column))


def _full_match_regex(pattern: str) -> str:
    return rf"r'\A[\x00-\x20]*{pattern}[\x00-\x20]*\z'"


def _cast_if_matches(
    cell: str, pattern: str, data_type: str, surely_fits: str = "false"
) -> str:
    return f"CASE WHEN {surely_fits} OR {cell} RLIKE {_full_match_regex(pattern)} THEN try_cast({cell} AS {data_type}) END"


@Parser
def keep_text(cell: str) -> str:
    """Return free text unchanged."""
    return cell


@Parser
def parse_id(cell: str) -> str:
    """Parse an ID of up to 18 digits as BIGINT."""
    # Skip the regex for short text that starts with a digit: the cast is strict enough, except that it trims U+007F.
    fast_path = f"octet_length({cell}) <= 18 AND {cell} >= '0' AND {cell} < ':' AND NOT contains({cell}, chr(127))"
    return _cast_if_matches(cell, _ID_PATTERN, "bigint", surely_fits=fast_path)


@Parser
def parse_count(cell: str) -> str:
    """Parse an integer of up to 9 digits as INT."""
    return _cast_if_matches(cell, _COUNT_PATTERN, "int")


@Parser
def parse_number(cell: str) -> str:
    """Parse a number with up to two decimal places as DECIMAL(12,2)."""
    return _cast_if_matches(cell, _NUMBER_PATTERN, NUMBER_TYPE)


@Parser
def parse_iso_date(cell: str) -> str:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(cell, _ISO_DATE_PATTERN, "date")


@Parser
def parse_iso_time(cell: str) -> str:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _cast_if_matches(cell, _ISO_TIMESTAMP_PATTERN, "timestamp_ntz")


@Parser
def parse_month(cell: str) -> str:
    """Parse ``yyyy-MM`` as the first day of that month."""
    return _cast_if_matches(cell, _MONTH_PATTERN, "date")


@Parser
def parse_stamp(cell: str) -> str:
    """The wall clock of a stamp like ``Sat Jan 06 00:00:00 WAT 2024``; weekday and zone are ignored."""
    month_literals = ", ".join(f"'-{month_num}-'" for month_num in range(1, 13))

    def to_iso_format(timestamp: str) -> str:
        month = f"array(NULL, {month_literals})[find_in_set(substr({timestamp}, 5, 3), '{_MONTH_NAMES}')]"
        return f"concat(substr({timestamp}, -4), {month}, substr({timestamp}, 9, 11))"

    # Nearly all timestamps are unpadded and need only one regex pass.
    trimmed = f"regexp_extract({cell}, {_full_match_regex(f'({_SHEET_TIMESTAMP_PATTERN})')}, 1)"
    return rf"try_cast(if({cell} RLIKE r'\A{_SHEET_TIMESTAMP_PATTERN}\z', {to_iso_format(cell)}, {to_iso_format(trimmed)}) AS timestamp_ntz)"


@Parser
def parse_any_date(cell: str) -> str:
    """Parse a spreadsheet timestamp or an ISO date as DATE."""
    return (
        f"coalesce(date({parse_stamp.template(cell)}), {parse_iso_date.template(cell)})"
    )


def format_sheet_timestamp(timestamp: Column | str, zone: str = "WAT") -> Column:
    """Format a local timestamp in the spreadsheet timestamp format."""
    return date_format(timestamp, f"EEE MMM dd HH:mm:ss '{zone}' yyyy")


def make_strict(parser: Parser) -> Parser:
    """Wrap a parser so that malformed input fails the job. Blank cells still return null."""

    def template(cell: str) -> str:
        error_expr = f"CASE WHEN {cell} RLIKE r'{NON_PADDING_PATTERN}' THEN raise_error('unreadable cell: ' || {cell}) END"
        return f"coalesce({parser.template(cell)}, {error_expr})"

    return Parser(template)
