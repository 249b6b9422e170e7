"""String expressions for alert explanations, message grouping and file names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    repeat,
    replace,
    split,
    substring_index,
    url_decode,
)

from logsieve.functions.basics import any_of


def contains_any(
    text: Column, substrings: Iterable[str], ignore_case: bool = False
) -> Column:
    """Return whether ``text`` contains any of the literal ``substrings``."""
    if ignore_case:
        text, substrings = lower(text), [substring.lower() for substring in substrings]
    return any_of(text.contains(substring) for substring in substrings)


def short_logger(logger: Column) -> Column:
    """Return the part of a logger name after the last dot, or the full name if it has no dot."""
    return substring_index(logger, ".", -1)


def message_template(message: Column) -> Column:
    """Extract the log template by replacing each token that contains a digit, ``/`` or ``=`` with ``<*>``."""
    return regexp_replace(message, r"(?<!\S)[^\s0-9/=]*+[0-9/=]\S*+", "<*>")


def path_component(uri: Column, depth: int) -> Column:
    """Return the URL-decoded path component of a file URI at the 1-based ``depth``."""
    components = split(regexp_replace(uri, "^[^/]*(//[^/]*)?", ""), "/")
    return url_decode(replace(components[depth], lit("+"), lit("%2B")))


def pad_right(text: Column, width: int) -> Column:
    """Right-pad ``text`` with spaces to ``width``. Unlike ``rpad``, this never truncates."""
    return concat(text, repeat(lit(" "), width - length(text)))


def pad_left(text: Column, width: int) -> Column:
    """Left-pad ``text`` with spaces to ``width``. Unlike ``lpad``, this never truncates."""
    return concat(repeat(lit(" "), width - length(text)), text)


def two_decimals(number: Column) -> Column:
    """Format a number to two decimal places with half-even rounding: 0.125 becomes ``0.12``."""
    return call_function("format_number", number, lit("0.00"))


def single_line(text: Column) -> Column:
    """Replace control characters and line separators with spaces to prevent log injection in notifications."""
    return regexp_replace(text, r"[\p{Cc}\p{Zl}\p{Zp}]", " ")
