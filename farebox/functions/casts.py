"""Safe casts for the staging layer, built as SQL strings so that persistent views can use them too."""

from __future__ import annotations

from farebox.functions.parsing import INTEGER_PATTERN
from farebox.names import quote_string_literal
from farebox.schemas import MONEY


def money_sql(column: str) -> str:
    """Return SQL that casts an amount to a decimal of scale 4, or to null if it is NaN or out of range.

    Ties round away from zero. Spark casts a double to a decimal via a string, which would dominate the cost of
    staging. Amounts that need no rounding (nearly all of them) are cast via an interval in seconds instead.
    This gives the same decimal using only integer arithmetic and is about six times as fast.
    """
    money_type = MONEY.simpleString()
    needs_no_rounding = f"abs({column}) < 1e9 AND rint({column} * 1e4) / 1e4 = {column}"
    return f"if({needs_no_rounding}, cast(INTERVAL 1 SECOND * {column} AS {money_type}), try_cast({column} AS {money_type}))"


def code_sql(column: str) -> str:
    """Return SQL that casts a string code to an integer.

    For example, ``' 7 '`` and ``'007'`` become 7, while ``'1.0'`` and ``'x'`` become null.
    """
    return f"CASE WHEN trim({column}) RLIKE {quote_string_literal(INTEGER_PATTERN)} THEN try_cast({column} AS bigint) END"
