"""Text-cleaning column expressions shared by every feed.

Plates are the join key of the whole fleet model. People type them with
lower case, padding, dashes, tabs and invisible characters, so every feed
reduces a plate to its upper-case letters and digits before joining.

Numbers arrive in Spanish spreadsheet conventions (dot for thousands, comma
for decimals) mixed with plain dot decimals and junk. Each feed has its own
rule, kept apart here because they give different answers on the same text.
All of them validate the text with a regular expression before casting, so
``try_cast`` never sees inputs such as ``12d`` or ``nan`` that it would
otherwise accept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal: optional minus, digits, optional dot and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

# White space that is trimmed, including no-break and zero-width spaces.
_EDGE_SPACE = " \t\n\v\f\r\u00A0\u200B\uFEFF"


def strip(c: Column) -> Column:
    """Trim white space of any kind from both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(c, F.lit(_EDGE_SPACE))


def plate_chars(c: Column) -> Column:
    """Upper-case the text and delete every character outside A-Z and 0-9."""
    return F.regexp_replace(F.upper(c), "[^A-Z0-9]", "")


def plate_key(c: Column) -> Column:
    """Cleaned plate key; NULL for a NULL or empty result."""
    k = plate_chars(c)
    return F.when(k != "", k)


def decimal_or_null(text: Column) -> Column:
    """The text as a double when it is a plain signed decimal, else NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def comma_decimal(text: Column) -> Column:
    """Delete the thousands dots and turn the decimal comma into a dot."""
    return F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def export_number_text(c: Column) -> Column:
    """Telemetry number text: every dot dropped, the comma turned into a dot, trimmed."""
    return strip(comma_decimal(c))


def number_or_zero(c: Column) -> Column:
    """Telemetry rule: drop every dot, comma becomes dot, parse; failure is 0.

    A dot-decimal value such as ``12.5`` therefore reads as 125, exactly as
    the export is interpreted downstream.
    """
    return decimal_or_zero(export_number_text(c))


def decimal_or_zero(text: Column) -> Column:
    return F.coalesce(decimal_or_null(text), F.lit(0.0))


def comma_aware_text(c: Column) -> Column:
    """Speed-feed number text: trimmed, and in Spanish notation only when it holds a comma."""
    t = strip(c)
    return F.when(t.contains(","), comma_decimal(t)).otherwise(t)


def number_comma_aware(c: Column) -> Column:
    """Speed-feed rule: Spanish notation only when a comma is present; failure is NULL."""
    return decimal_or_null(comma_aware_text(c))


def money(c: Column) -> Column:
    """Amount rule for repairs and fuel prices; failure is NULL.

    Keeps digits, comma, dot and minus. With both a comma and a dot the dots
    are thousands separators; with only a comma it is the decimal mark. The
    rest must be a plain signed decimal, so ``1.234`` is 1.234 and
    ``1.234.567`` is NULL.
    """
    t = F.regexp_replace(c, "[^0-9,.\\-]", "")
    has_comma = t.contains(",")
    has_dot = t.contains(".")
    t = (
        F.when(has_comma & has_dot, comma_decimal(t))
        .when(has_comma, F.translate(t, ",", "."))
        .otherwise(t)
    )
    return decimal_or_null(t)


def score_number(c: Column) -> Column:
    """Driving-score rule: commas become dots, keep digits, dot and minus; failure is NULL.

    ``8,5 pts`` reads as 8.5 and ``8/10`` as 810, as the sheets are read.
    """
    t = F.regexp_replace(F.translate(c, ",", "."), "[^0-9.\\-]", "")
    return decimal_or_null(t)


def plain_number_or_zero(c: Column) -> Column:
    """Trip-weight rule: a plain dot decimal, anything else is 0."""
    return F.coalesce(decimal_or_null(c), F.lit(0.0))


def code_points(c: Column) -> Column:
    """Each character as upper-case hex of its code point, four digits or more, space-separated."""
    chars = F.regexp_extract_all(c, F.lit("(?s)(.)"), 1)
    return F.array_join(F.transform(chars, lambda ch: F.format_string("%04X", F.ascii(ch))), " ")
