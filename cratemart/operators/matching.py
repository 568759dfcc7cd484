"""Substring matching of free text against a list of reference names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemart.operators.lookup import lookup

# Length of the prefix used as a blocking key. A text that contains a name also contains its prefix.
_PREFIX_LENGTH = 3


def with_best_match(
    df: DataFrame, text_col: str, names: DataFrame, name_col: str, priority_col: str
) -> DataFrame:
    """Add the `name_col` value that best matches each row's `text_col`, or null if none matches.

    An exact match ranks above a case-insensitive substring match, and ties go to the lowest
    `priority_col`. Each text is only compared with names whose prefix it contains, which allows
    an equi-join without missing any matches.
    """
    texts = df.select(text_col).distinct()
    ngrams = texts.select(
        text_col, F.explode(_char_ngrams(F.lower(text_col))).alias("_opening")
    )
    prefixes = names.select(
        name_col,
        priority_col,
        F.left(F.lower(name_col), F.lit(_PREFIX_LENGTH)).alias("_opening"),
    )
    best_matches = (
        ngrams.join(prefixes, "_opening")
        .where(F.lower(text_col).contains(F.lower(name_col)))
        .groupBy(text_col)
        .agg(
            F.min_by(
                name_col, F.struct(F.col(name_col) != F.col(text_col), priority_col)
            ).alias(name_col)
        )
    )
    return lookup(df, best_matches, text_col)


def _char_ngrams(text: Column) -> Column:
    """Return the distinct character n-grams up to `_PREFIX_LENGTH`, including the empty string."""

    def ngrams_at(start: Column) -> Column:
        return F.array(
            *(text.substr(start, F.lit(size)) for size in range(_PREFIX_LENGTH + 1))
        )

    start_positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.array_distinct(F.flatten(F.transform(start_positions, ngrams_at)))
