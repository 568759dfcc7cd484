"""String formatting, keyword classification and label recoding."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratemart.functions.columns import ColumnOrName, as_column


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Left-pad the number with zeros to `width` digits. Unlike `lpad`, this never truncates."""
    digits = as_column(number).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def serial_code(prefix: str, sequence_number: ColumnOrName, width: int) -> Column:
    """Build a human-readable surrogate key such as CLI-000042."""
    return F.concat(F.lit(f"{prefix}-"), zero_pad(sequence_number, width))


def sentence_case(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest of the string."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def normalize_label(label: ColumnOrName) -> Column:
    """Trim and uppercase a manually entered label, returning null if it is blank."""
    return F.nullif(F.upper(F.trim(label)), F.lit(""))


def underscores_to_spaces(text: ColumnOrName) -> Column:
    """Replace underscores with spaces to make an identifier readable."""
    return F.translate(text, "_", " ")


def contains_any(
    text: ColumnOrName, keywords: Iterable[str], *, ignore_case: bool = False
) -> Column:
    """Check whether any keyword is a literal substring of the text, ignoring word boundaries."""
    if ignore_case:
        text, keywords = F.lower(text), [keyword.lower() for keyword in keywords]
    return reduce(or_, (as_column(text).contains(keyword) for keyword in keywords))


def classify(
    text: ColumnOrName, rules: Mapping[str, Iterable[str]], default: str
) -> Column:
    """Return the label of the first rule with a keyword in the text, or `default` if none match."""
    matches = (
        F.when(contains_any(text, keywords), label) for label, keywords in rules.items()
    )
    return F.coalesce(*matches, F.lit(default))


def recode(value: ColumnOrName, mapping: Mapping, default: object = None) -> Column:
    """Replace each value with its entry in `mapping`.

    Unmapped values fall back to `default`, which can be null, a literal or a column. Pass the
    input column as `default` to leave unmapped values unchanged.
    """
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, as_column(value)), F.lit(default))
