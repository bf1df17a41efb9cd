"""Word tokenization: maximal runs of Unicode letters (general category L)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTER_RUN = r"\p{L}+"


def tokenize(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row ``(id, position, word)`` per word occurrence, positions 1-based in text order.

    Digits, punctuation, white space, emoji, combining marks and underscores separate
    words ("don't" gives "don" and "t"); case is kept and nothing is normalised.
    Rows with a NULL id or text give nothing.
    """
    words = F.regexp_extract_all(F.col(text_column), F.lit(LETTER_RUN), 0)
    return (
        df.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
        .select(id_column, F.posexplode(words).alias("pos", "word"))
        .select(id_column, (F.col("pos") + 1).cast("int").alias("position"), "word")
    )
