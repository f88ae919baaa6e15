"""Token rows and token counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.functions.columns import split_tokens


def tokenize_lines(lines: DataFrame, delimiter: str = ",", value_col: str = "value",
                   keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 0-based ``pos`` in the line.

    Splitting follows the JVM ``String.split`` rule: inner empty tokens stay,
    trailing empty tokens go, an empty line is one empty token.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != value_col]
    return lines.select(*keep, F.col(value_col).alias("line"),
                        F.posexplode(split_tokens(F.col(value_col), delimiter))
                        .alias("pos", "token"))


def token_counts(lines: DataFrame, delimiter: str = ",", value_col: str = "value") -> DataFrame:
    """Occurrences per distinct token (exact string comparison)."""
    tokens = lines.select(F.explode(split_tokens(F.col(value_col), delimiter)).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def windowed_token_counts(lines: DataFrame, ts_col: str, duration: str,
                          delimiter: str = ",", value_col: str = "value") -> DataFrame:
    """Occurrences per (epoch-aligned window of ``ts_col``, token)."""
    tokens = lines.where(F.col(value_col).isNotNull()).select(
        F.window(ts_col, duration).start.alias("window_start"),
        F.explode(split_tokens(F.col(value_col), delimiter)).alias("token"))
    return tokens.groupBy("window_start", "token").agg(F.count(F.lit(1)).alias("n"))
