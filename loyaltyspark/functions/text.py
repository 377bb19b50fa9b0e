"""Column expressions for raw text: trimming, missing-value tokens and folded keys.

Builders ending in ``_sql`` return Spark SQL expression text over an input
expression, so a wide projection is parsed once in the JVM instead of being
assembled call by call; the Column-returning wrappers take a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens that a CSV reader turns into NULL before any trimming
# (the default NA list of the usual CSV tooling). Matched exactly, case-sensitive.
READER_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Values that still mean "missing" once leading and trailing white space is gone.
TRIMMED_NULL_TOKENS = ("", "nan", "None")

# White space removed at both ends of a value: the characters for which Python's
# str.isspace() is true (ASCII controls 9-13 and 28-31, space, NEL, NBSP, the
# Unicode space separators U+1680, U+2000-U+200A, U+202F, U+205F, U+3000 and the
# line and paragraph separators U+2028, U+2029).
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Collation used to compare labels ignoring case and accents.
FOLDED_COLLATION = "UNICODE_CI_AI"


def sql_string(value: str) -> str:
    """A Spark SQL string literal; characters are kept raw, only quotes and
    backslashes are escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values) -> str:
    return ", ".join(sql_string(v) for v in values)


def strip_space_sql(expr: str) -> str:
    return f"btrim({expr}, {sql_string(WHITE_SPACE_CHARS)})"


def clean_text_sql(expr: str) -> str:
    """SQL for :func:`clean_text` over an input expression."""
    trimmed = strip_space_sql(expr)
    return (
        f"CASE WHEN {expr} IN ({sql_list(READER_NULL_TOKENS)}) THEN CAST(NULL AS STRING) "
        f"WHEN {trimmed} IN ({sql_list(TRIMMED_NULL_TOKENS)}) THEN CAST(NULL AS STRING) "
        f"ELSE {trimmed} END"
    )


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def strip_space(name: str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.expr(strip_space_sql(quote_name(name)))


def clean_text(name: str) -> Column:
    """Null reader tokens, trim, then null values that are empty, ``nan`` or ``None``.

    ``NA`` becomes NULL but a padded ``NA`` survives as ``NA``; a padded ``None``
    becomes NULL. Case, accents and inner spaces are kept.
    """
    return F.expr(clean_text_sql(quote_name(name)))


def folded(c: Column) -> Column:
    """A grouping key that compares text ignoring case and accents."""
    return F.collate(c, FOLDED_COLLATION)


def action_name(name: str) -> Column:
    """Trimmed, lower-cased request action (``' REMAP '`` gives ``remap``)."""
    return F.expr(f"lower({strip_space_sql(quote_name(name))})")
