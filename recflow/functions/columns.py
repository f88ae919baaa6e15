"""Scalar column expressions.

All are compositions of built-in Spark SQL functions, so they stay inside
whole-stage code generation; none of them calls into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a request value: code points 0-32
# (controls and the space).
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A plain decimal integer: ASCII digits with an optional sign.
_PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def parse_index(value: Column) -> Column:
    """The integer item index a request value holds, else null.

    The value is stripped of leading and trailing characters with code point
    32 or less; what remains must be ASCII digits with an optional leading
    ``+`` or ``-`` and fit a signed 32-bit integer.
    """
    stripped = F.regexp_replace(value, _EDGE_CONTROL, "")
    return F.when(stripped.rlike(_PLAIN_INTEGER), stripped.try_cast("int"))


def split_tokens(value: Column, delimiter: str = ",") -> Column:
    """Split a line the way ``String.split`` on the JVM does.

    Inner empty tokens stay, trailing empty tokens are dropped, a line made
    only of delimiters gives no token, and an empty line gives one empty
    token.  Tokens are not trimmed or case folded.
    """
    quoted = re.escape(delimiter)
    body = F.regexp_replace(value, f"(?:{quoted})+\\z", "")
    return (F.when(value.isNull(), F.lit(None).cast("array<string>"))
            .when(value == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, quoted, -1)))


def squared_norm(vec: Column) -> Column:
    return F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)


def usable_vector(vec: Column) -> Column:
    """True for a non-empty vector of finite numbers with a non-zero norm."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    norm2 = squared_norm(vec)
    return (vec.isNotNull() & (F.size(vec) > 0) & finite
            & (norm2 > 0) & (norm2 < F.lit(float("inf"))))


def cosine(a: Column, b: Column) -> Column:
    """``dot(a, b) / (norm(a) * norm(b))`` in doubles; null for a zero norm.

    Vectors of different lengths give null.
    """
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y),
                      F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    denom = F.sqrt(squared_norm(a)) * F.sqrt(squared_norm(b))
    return F.when(F.size(a) == F.size(b), F.try_divide(dot, F.when(denom != 0, denom)))


def epoch_millis(ts: Column | None = None) -> Column:
    """Epoch milliseconds of ``ts`` (truncated), or of the current time."""
    return F.unix_millis(ts if ts is not None else F.current_timestamp())
