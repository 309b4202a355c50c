"""Word counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, lower, split

from tallymill.execution import repartition_if_small
from tallymill.functions.text import split_words


def count_words(
    df: DataFrame, text_col: str = "text", single_space: bool = False
) -> DataFrame:
    """Count words case-insensitively and return ``word`` and ``count``, most frequent first.

    Text is split on runs of Unicode whitespace or, with ``single_space``, on every space, keeping empty tokens.
    Map-side partial aggregation prevents frequent words from skewing the shuffle.
    """
    tokens = split(lower(text_col), " ") if single_space else split_words(text_col)
    counts = (
        repartition_if_small(df.select(text_col))
        .select(explode(tokens).alias("word"))
        .groupBy("word")
        .count()
    )
    # Without the word as a tiebreaker, all words that occur once would be sorted by a single task.
    return counts.orderBy(desc("count"), "word")
