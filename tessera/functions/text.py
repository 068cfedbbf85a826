"""String column functions with JVM string semantics.

The jobs this library reproduces split lines with the JVM's ``String.split``
and trim numbers with ``String.trim``.  Both differ from Spark's defaults, so
they are spelled out here as plain column expressions that stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters String.trim removes: every code point from U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Base-10 integer with an optional sign, as Integer.parseInt accepts it.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Plain decimal: digits, an optional sign and an optional '.' fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_split(col: Column | str, sep: str) -> Column:
    """Split on one literal character the way ``String.split`` does.

    An empty string gives one empty token; otherwise trailing separators are
    dropped first, a string of separators only gives no token, and leading
    and inner empty tokens are kept.  Null stays null.
    """
    if len(sep) != 1:
        raise ValueError("jvm_split takes a single separator character")
    c = _col(col)
    stripped = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, "\\Q" + sep + "\\E", -1))
    )


def explode_tokens(df, col: str, sep: str, word: str = "word", pos: str | None = None):
    """One row per token of ``col`` (JVM split on ``sep``); null lines give none."""
    tokens = jvm_split(col, sep)
    if pos is None:
        return df.select("*", F.explode(tokens).alias(word))
    return df.select("*", F.posexplode(tokens).alias(pos, word))


def jvm_trim(col: Column | str) -> Column:
    """Remove surrounding characters U+0000 to U+0020, like ``String.trim``."""
    return F.trim(_col(col), F.lit(CONTROL_AND_SPACE))


def parse_int_strict(col: Column | str) -> Column:
    """The trimmed text as a 32-bit integer, or null unless it is one exactly."""
    t = jvm_trim(col)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_decimal_text(col: Column | str) -> Column:
    """The trimmed text as a double when it is a plain decimal, else null."""
    t = jvm_trim(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def null_as_text(col: Column | str) -> Column:
    """Render null as the text 'null', as JVM string concatenation does."""
    return F.coalesce(_col(col).cast("string"), F.lit("null"))


def affix(col: Column | str, prefix: str = "", suffix: str = "") -> Column:
    """Concatenate constants around a value; a null value reads 'null'."""
    return F.concat(F.lit(prefix), null_as_text(col), F.lit(suffix))


#: What stands for a tab, line feed and carriage return in escaped text.
_CONTROLS = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def escape_controls(col: Column | str) -> Column:
    """Write backslashes, tabs and line ends as two characters each, so that the text fits into one field of a line."""
    col = F.replace(_col(col), F.lit("\\"), F.lit("\\\\"))
    for control, escaped in _CONTROLS.items():
        col = F.replace(col, F.lit(control), F.lit(escaped))
    return col


def unescape_controls(col: Column | str) -> Column:
    """The text that :func:`escape_controls` was given."""

    def restore(part):
        for control, escaped in _CONTROLS.items():
            part = F.replace(part, F.lit(escaped), F.lit(control))
        return part

    # Between escaped backslashes, every other backslash starts a control character.
    return F.array_join(F.transform(F.split(col, r"\\\\"), restore), "\\")
