"""Column expressions for parsing numbers and for exact, explicitly rounded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loyaltyspark.functions.text import quote_name, sql_string

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone) and an optional exponent. Thousands separators, NaN, inf and
# letters are rejected.
NUMBER_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

PARSE_SCALE = 6
PARSED_TYPE = "decimal(24,6)"


def round_number_sql(expr: str) -> str:
    """Numeric text to ``decimal(38,6)``, rounded once, half to even.

    Digits after the 17th place of a fraction matter only if they aren't all
    zeros: then they are more than a tie. So a single 1 stands for them, and
    reading the number rounds nothing away that could decide. Numbers too
    large for 30 places are read to 18.
    """
    short = f"regexp_replace({expr}, '^([+-]?[0-9]*[.][0-9]{{17}})[0-9]*[1-9][0-9]*', '$11')"
    return f"coalesce({', '.join(f'try_cast(bround(try_cast({short} AS decimal(38,{places})), {PARSE_SCALE}) AS decimal(38,6))' for places in (30, 18))})"


def parse_number_sql(expr: str) -> str:
    """Text to ``decimal(38,6)``, kept to 6 places half to even; NULL when unparsable.

    ``decimal(38,6)`` is wide enough for any 64-bit key.
    """
    return f"CASE WHEN {expr} RLIKE {sql_string(NUMBER_PATTERN)} THEN {round_number_sql(expr)} END"


def parse_decimal_sql(expr: str) -> str:
    return f"try_cast({parse_number_sql(expr)} AS {PARSED_TYPE})"


def parse_whole_sql(expr: str) -> str:
    d = parse_number_sql(expr)
    return f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS bigint) END"


def parse_number(name: str) -> Column:
    return F.expr(parse_number_sql(quote_name(name)))


def parse_decimal(name: str) -> Column:
    """Parse text as ``decimal(24,6)``; unparsable or out-of-range text is NULL."""
    return F.expr(parse_decimal_sql(quote_name(name)))


def parse_whole(name: str) -> Column:
    """Parse text as a 64-bit integer: ``123.0`` gives 123, ``12.5`` gives NULL."""
    return F.expr(parse_whole_sql(quote_name(name)))


def is_whole(d: Column) -> Column:
    return d == F.floor(d)


def null_negative(c: Column) -> Column:
    """Keep zero and positive values; negative values become NULL."""
    return F.when(c >= 0, c)


def round_half_even(c: Column, scale: int, to_type: str | None = None) -> Column:
    """Round a decimal half to even, optionally casting (overflow gives NULL)."""
    r = F.bround(c, scale)
    return r.try_cast(to_type) if to_type else r


def round_half_up(c: Column, scale: int, to_type: str | None = None) -> Column:
    """Round a decimal half away from zero, optionally casting (overflow gives NULL)."""
    r = F.round(c, scale)
    return r.try_cast(to_type) if to_type else r


def exact_ratio_sql(num: str, den: str, scale: int = 2, factor: int = 1) -> str:
    """``factor * num / den`` computed exactly, rounded half away from zero.

    Integral division of exact decimals leaves no intermediate rounding:
    ``q = (|factor*num| * 2 * 10^scale + |den|) div (2 * |den|)``. NULL when
    either side is NULL or the denominator is zero. Type ``decimal(38, scale)``.
    """
    unit = 10 ** scale
    n = f"CAST(({num}) * {factor} AS decimal(38,6))"
    d = f"CAST(({den}) AS decimal(38,6))"
    q = f"((abs({n}) * {2 * unit} + abs({d})) div (abs({d}) * 2))"
    signed = f"CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END"
    value = f"CAST(CAST({signed} AS decimal(38,0)) / {unit} AS decimal(38,{scale}))"
    return f"CASE WHEN {d} <> 0 AND {n} IS NOT NULL THEN {value} END"


def exact_ratio(num: str, den: str, scale: int = 2, factor: int = 1) -> Column:
    """Column form of :func:`exact_ratio_sql` over two column names."""
    return F.expr(exact_ratio_sql(quote_name(num), quote_name(den), scale, factor))


def exact_mean(total: str, count: str, scale: int = 2) -> Column:
    """Mean as ``total / count`` computed exactly, rounded half away from zero."""
    return exact_ratio(total, count, scale)


def percent(num: str, den: str, scale: int = 2) -> Column:
    """``100 * num / den``, exact, rounded half away from zero; NULL on a zero denominator."""
    return exact_ratio(num, den, scale, factor=100)
