"""Column expressions that clean and decode the codes of the completions data.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and are pushed
into scans and joins like any other predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from awardlens.functions.vocab import AWARD_RULES, RACE_NAMES, SEX_NAMES

# A field code is valid as one or two digits, optionally followed by a dot and one to four digits.
CIP_PATTERN = r"^[0-9]{1,2}(\.[0-9]{1,4})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_cip(c: str | Column) -> Column:
    """Canonical ``NN.NNNN`` field code, or NULL when the trimmed text is not a valid code.

    Spreadsheets drop zeros on both sides of the dot (``4.731`` for ``04.7310``, ``15`` for ``15.0000``), so
    the integer part is left-padded and the decimals right-padded with zeros. More than four decimals or
    any other character makes the code invalid rather than rounded.
    """
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^([0-9]{1,2})", 1)
    decimals = F.regexp_extract(t, r"\.([0-9]{1,4})$", 1)
    return F.when(
        t.rlike(CIP_PATTERN),
        F.concat(F.lpad(whole, 2, "0"), F.lit("."), F.rpad(decimals, 4, "0")),
    )


def pad_code(c: str | Column, width: int = 2, pad: str = "0") -> Column:
    """Trim and left-pad a code to ``width``; longer codes are kept whole, never truncated."""
    t = F.trim(_col(c))
    return F.when(F.length(t) >= width, t).otherwise(F.lpad(t, width, pad))


def canonical_award(c: str | Column) -> Column:
    """Two-digit award level code (``5`` and ``05`` are the same level)."""
    return pad_code(c, 2, "0")


def first_match_label(
    c: str | Column, rules: Sequence[tuple[str, str]], *, regex: bool = False
) -> Column:
    """The label of the first rule whose pattern occurs in ``c``, else ``c`` unchanged.

    Patterns are literal, case-sensitive substrings unless ``regex`` is set.
    """
    src = _col(c)
    expr = None
    for pattern, label in rules:
        test = src.rlike(pattern) if regex else src.contains(pattern)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return src if expr is None else expr.otherwise(src)


def award_label(valuelabel: str | Column, rules: Sequence[tuple[str, str]] = AWARD_RULES) -> Column:
    """Short award label decoded from a code book label."""
    return first_match_label(valuelabel, rules)


def position_in(c: str | Column, levels: Sequence[str]) -> Column:
    """1-based position of ``c`` in ``levels``; NULL for a value outside the list (or a NULL value)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), _col(c)).cast("int")
    return F.when(pos > 0, pos)


def in_levels(c: str | Column, levels: Sequence[str]) -> Column:
    """``c`` if it is one of ``levels``, else NULL."""
    src = _col(c)
    return F.when(src.isin(list(levels)), src)


def not_in(c: str | Column, values: Sequence[str]) -> Column:
    """Exclusion test that keeps NULL values (``NOT IN`` alone would drop them)."""
    return F.coalesce(~_col(c).isin(list(values)), F.lit(True))


def race_of(variable: str | Column, names: dict[str, str] = RACE_NAMES) -> Column:
    """Race group from the four characters after the leading ``C`` of a count column name."""
    v = _col(variable)
    code = F.substring(v, 2, 4)
    expr = None
    for k, name in names.items():
        expr = F.when(code == k, F.lit(name)) if expr is None else expr.when(code == k, F.lit(name))
    return expr.otherwise(v)


def sex_of(variable: str | Column, names: dict[str, str] = SEX_NAMES) -> Column:
    """Sex from the last character of a count column name: T Total, M Male, W Woman."""
    v = _col(variable)
    last = F.substring(v, -1, 1)
    expr = None
    for k, name in names.items():
        expr = F.when(last == k, F.lit(name)) if expr is None else expr.when(last == k, F.lit(name))
    return expr.otherwise(v)


def year_from_name(name: str | Column, *, strict: bool = True) -> Column:
    """Report year: the four digits after the leading ``c`` of a file's base name, case ignored.

    With ``strict`` a name without a year raises an error when the row is evaluated, inside the executors.
    """
    base = F.substring_index(F.translate(_col(name), "\\", "/"), "/", -1)
    year = F.regexp_extract(F.lower(base), r"^c([0-9]{4})", 1).try_cast("int")
    if not strict:
        return year
    named = F.coalesce(_col(name), F.lit("NULL"))
    return F.coalesce(year, F.raise_error(F.concat(F.lit("no report year in file name: "), named)).cast("int"))


def strip_one_cr(c: str | Column) -> Column:
    """The text with one trailing carriage return removed."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def strip_quotes(c: str | Column) -> Column:
    """The text without one pair of surrounding double quotes."""
    return F.regexp_replace(_col(c), r'^"(.*)"$', "$1")


def try_divide(num: str | Column, den: str | Column) -> Column:
    """Double quotient that is NULL when the denominator is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))
