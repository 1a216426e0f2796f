"""Pairwise item co-occurrence counts, for datasets with far fewer items than holders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_WORD_BITS = 64


def count_shared_holders(
    holdings_df: DataFrame, holder_col: str, item_col: str
) -> DataFrame:
    """Count the distinct holders of both items as `shared` for each pair `item_a <= item_b`, omitting zero counts.

    Items must be integers. An item paired with itself gives its total holder count. To avoid enumerating each
    holder's pairs, their items are packed into 64-bit bitmaps, so that a single row updates 64 counters.
    """
    bitmaps_df = holdings_df.groupBy(
        holder_col, expr(f"shiftright(bigint({item_col}), 6) AS word")
    ).agg(expr(f"bit_or(shiftleft(1L, int({item_col} & 63))) AS bits"))
    holder_items_df = (
        bitmaps_df.selectExpr(
            holder_col, "word", "bits", f"explode(sequence(0, {_WORD_BITS - 1})) AS bit"
        )
        .filter("getbit(bits, bit) = 1")
        .selectExpr(holder_col, f"word * {_WORD_BITS} + bit AS item_a")
    )
    bit_counts_sql = ", ".join(f"sum(getbit(bits, {bit}))" for bit in range(_WORD_BITS))
    return (
        holder_items_df.join(bitmaps_df, holder_col)
        .filter("shiftright(item_a, 6) <= word")
        .groupBy("item_a", "word")
        .agg(expr(f"array({bit_counts_sql}) AS counters"))
        .selectExpr("item_a", "word", "posexplode(counters) AS (bit, shared)")
        .selectExpr("item_a", f"word * {_WORD_BITS} + bit AS item_b", "shared")
        .filter("item_a <= item_b AND shared > 0")
    )
