"""Text and number cleaning as native column expressions.

Every function here takes and returns :class:`~pyspark.sql.Column` objects, so
they run inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.schemas import NA_TOKENS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# SQL text of the same expressions.  Wide projections (dozens of columns) are
# written with ``selectExpr`` over these strings: one call into the JVM per
# projection instead of one per expression node.


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


_TOKENS_SQL = ", ".join("'" + t + "'" for t in NA_TOKENS)


def null_if_token_sql(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKENS_SQL}) THEN NULL ELSE {x} END"


def typed_cell_sql(x: str, data_type: T.DataType) -> str:
    """SQL for a text cell in its declared type (missing tokens and unparseable text are NULL)."""
    cell = null_if_token_sql(x)
    if isinstance(data_type, T.StringType):
        return cell
    return f"try_cast({cell} AS {data_type.simpleString()})"


def clean_numeric_sql(x: str, keep_sign: bool = False) -> str:
    pattern = "[^0-9.-]" if keep_sign else "[^0-9.]"
    return f"try_cast(regexp_replace(CAST({x} AS STRING), '{pattern}', '') AS DOUBLE)"


def clean_number_sql(x: str, keep_sign: bool = False) -> str:
    value = f"nanvl(CAST({x} AS DOUBLE), CAST(NULL AS DOUBLE))"
    return value if keep_sign else f"abs({value})"


def clean_feature_sql(x: str, data_type: T.DataType, keep_sign: bool = False) -> str:
    if isinstance(data_type, T.StringType):
        return clean_numeric_sql(x, keep_sign)
    return clean_number_sql(x, keep_sign)


def null_if_token(c) -> Column:
    """Missing-value tokens ('', 'N/A', 'NA', 'null', 'NULL', 'nan', 'NaN') become NULL.

    The match is exact: no trimming, case-sensitive.
    """
    if isinstance(c, str):
        return F.expr(null_if_token_sql(quote(c)))
    return F.when(c.isin(NA_TOKENS), F.lit(None).cast(T.StringType())).otherwise(c)


def clean_numeric(c, keep_sign: bool = False) -> Column:
    """Read decorated numeric text such as '72 F', '8 mph' or '12.5 %' as a double.

    Every character other than the digits and '.' is deleted, so a minus sign
    is lost too ('-3' reads as 3).  ``keep_sign=True`` keeps minus signs.  An
    empty or malformed remainder (two dots, a lone '.') is NULL.
    """
    if isinstance(c, str):
        return F.expr(clean_numeric_sql(quote(c), keep_sign))
    pattern = "[^0-9.-]" if keep_sign else "[^0-9.]"
    return F.regexp_replace(c.cast(T.StringType()), pattern, "").try_cast(T.DoubleType())


def clean_number(c, keep_sign: bool = False) -> Column:
    """The numeric counterpart of :func:`clean_numeric` for columns already typed as numbers.

    A number never goes through text (so 1e-05 stays 1e-05); NaN becomes NULL,
    and without ``keep_sign`` the sign is dropped, as the text cleaning does.
    """
    if isinstance(c, str):
        return F.expr(clean_number_sql(quote(c), keep_sign))
    c = F.nanvl(c.cast(T.DoubleType()), F.lit(None).cast(T.DoubleType()))
    return c if keep_sign else F.abs(c)


def clean_feature(c, data_type: T.DataType, keep_sign: bool = False) -> Column:
    """Clean one model feature according to its stored type."""
    if isinstance(data_type, T.StringType):
        return clean_numeric(c, keep_sign)
    return clean_number(c, keep_sign)


def normalize_key(c) -> Column:
    """Text player id in comparable form: one trailing '.0' removed, NULL kept."""
    return F.regexp_replace(_col(c).cast(T.StringType()), r"\.0$", "")


def invert_name(c, keep_without_comma: bool = False) -> Column:
    """'Last, First' to 'First Last', with the audit's exact positional rule.

    With ``a`` the 0-based position of the first comma, the result is the text
    from ``a + 2`` on, a space, then the text before ``a``.  With no comma the
    same rule reads ``a = -1``: the name without its first character, a space,
    then the name without its last character.  ``keep_without_comma=True``
    returns such a name unchanged instead.
    """
    c = _col(c)
    comma = F.instr(c, ",")
    with_comma = F.concat(
        _substring_from(c, comma + 2), F.lit(" "), _substring_len(c, F.lit(1), comma - 1)
    )
    without_comma = c if keep_without_comma else F.concat(
        _substring_from(c, F.lit(2)), F.lit(" "), _substring_len(c, F.lit(1), F.length(c) - 1)
    )
    return F.when(comma > 0, with_comma).otherwise(without_comma)


def _substring_from(c: Column, start: Column) -> Column:
    """1-based substring from ``start`` to the end."""
    return F.substring(c, start, F.greatest(F.length(c) - start + 1, F.lit(0)))


def _substring_len(c: Column, start: Column, length: Column) -> Column:
    return F.substring(c, start, F.greatest(length, F.lit(0)))


def extract_between(c, start: str, end: str) -> Column:
    """Text after the first ``start`` marker up to the first ``end`` marker after it.

    Markers are excluded and nothing is trimmed.  NULL when the text is NULL
    or either marker is missing.
    """
    c = _col(c)
    first = F.instr(c, start)
    tail = _substring_from(c, first + len(start))
    stop = F.instr(tail, end)
    return F.when((first > 0) & (stop > 0), _substring_len(tail, F.lit(1), stop - 1))


def repair_delimiters(c) -> Column:
    """Each non-overlapping ';;;;;', left to right, becomes ';;;;' (no rescan)."""
    return F.replace(_col(c), F.lit(";;;;;"), F.lit(";;;;"))


def strip_opponent_prefix(c) -> Column:
    """Drop the home/away marker: the text after the first space, or all of it."""
    c = _col(c)
    space = F.instr(c, " ")
    return F.when(space > 0, _substring_from(c, space + 1)).otherwise(c)


def classify_position(c) -> Column:
    """'p' when the position code, read as a number, equals 1; otherwise 'h'."""
    code = _col(c).cast(T.StringType()).try_cast(T.DoubleType())
    return F.when(code == 1.0, F.lit("p")).otherwise(F.lit("h"))


def parse_log_date(c) -> Column:
    """Game-log date: exactly eight digits, yyyyMMdd; anything else is NULL."""
    c = _col(c).cast(T.StringType())
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def parse_iso_date(c) -> Column:
    """Box-score date: exactly yyyy-MM-dd; anything else is NULL."""
    c = _col(c).cast(T.StringType())
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def typed_cell(c, data_type: T.DataType) -> Column:
    """A parsed text cell in its declared type: missing tokens and unparseable text are NULL."""
    if isinstance(c, str):
        return F.expr(typed_cell_sql(quote(c), data_type))
    c = null_if_token(c)
    if isinstance(data_type, T.StringType):
        return c
    return c.try_cast(data_type)
