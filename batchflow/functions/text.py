"""Column expressions for the line formats the jobs read.

Every rule here is a built-in Spark expression (regular expressions run in the
JVM), so the parsers stay inside whole-stage code generation and never ship rows
to Python.

The splitting rules follow the behaviour of a classic line-oriented text
pipeline rather than Spark's own ``split``:

* separators are matched greedily; a leading separator gives an empty first
  field; trailing separators give no fields at all;
* an empty string splits into one empty field;
* a string made only of separators splits into no fields.

Spark's ``split`` keeps trailing empty fields, so the helpers strip trailing
separators first and special-case the empty and separator-only inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, TAB, LF, VT, FF, CR.  No-break
# and ideographic spaces are deliberately not in the class.
ASCII_WS_CHARS = " \t\n\x0b\x0c\r"
ASCII_WS = r"[ \t\n\x0B\f\r]"
ASCII_WS_RUN = ASCII_WS + "+"

# Characters U+0000 to U+0020, which a classic string trim removes at both ends.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))

# A base-10 32-bit integer as text: optional sign, ASCII digits, leading zeros
# allowed, nothing else (no blanks).  The range is checked by the cast.
_INT_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, separator_regex: str, separator_chars: str) -> Column:
    """Split ``c`` on ``separator_regex`` with the line-format rules above.

    ``separator_chars`` are the characters a separator consists of; trailing
    ones are trimmed before splitting.  Returns ``ARRAY<STRING>``; NULL input
    gives NULL.
    """
    c = _col(c)
    stripped = F.rtrim(c, F.lit(separator_chars))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator_regex, -1))
    )


def split_ws(c: Column | str) -> Column:
    """Split on runs of ASCII white space (tokens of a text line)."""
    return split_fields(c, ASCII_WS_RUN, ASCII_WS_CHARS)


def split_tab(c: Column | str) -> Column:
    """Split on each TAB."""
    return split_fields(c, "\t", "\t")


def split_space(c: Column | str) -> Column:
    """Split on each single space (one space, one separator)."""
    return split_fields(c, " ", " ")


def trim_control(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 at both ends (tabs and spaces included,
    no-break space kept)."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def is_int_text(c: Column | str) -> Column:
    """True when ``c`` is an optional sign and ASCII digits (any value)."""
    return _col(c).rlike(_INT_TEXT)


def parse_int32(c: Column | str) -> Column:
    """Read ``c`` as a 32-bit signed integer, NULL when it is not exactly one.

    Accepts ``+7``, ``007``, ``-0042``; rejects blanks anywhere, other digits,
    decimals and values outside [-2^31, 2^31 - 1].
    """
    c = _col(c)
    return F.when(is_int_text(c), c.try_cast("int"))


def require_int32(c: Column | str, message: str) -> Column:
    """Like :func:`parse_int32` but fails the Spark job on a value that is not a
    32-bit integer.  NULL input stays NULL."""
    c = _col(c)
    parsed = parse_int32(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit(message + ": "), c))
    ).otherwise(parsed)


def render_or_null(c: Column | str, null_text: str = "null") -> Column:
    """Text of ``c`` for a text sink, with ``null_text`` (the four letters
    ``null`` by default) for NULL, so that columns never shift."""
    return F.coalesce(_col(c).cast("string"), F.lit(null_text))
