"""Display labels, and text normalization for matching product names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    when,
)

from gondola.functions.binding import let

# Regex for Unicode whitespace; ``trim`` and ``\s`` miss the no-break space.
WHITE_SPACE = r"\p{IsWhite_Space}"

# Shops abbreviate long words to this many letters, as in "cerv." for "cerveza".
_STEM_LENGTH = 4


def label_to_int(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer; null for other text or on overflow."""
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(data_type))


def display_label(separator: str, *parts: Column | str) -> Column:
    """Join ``parts`` with ``separator``; null if any part is null, so missing values are not silently skipped."""
    return concat(
        parts[0], *[col for part in parts[1:] for col in (lit(separator), part)]
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and strip accents. Uses Arrow for Unicode decomposition, which Spark lacks."""

    @arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFD")

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for every filter.
    return lower(regexp_replace(decompose.asNondeterministic()(text), r"\p{M}+", ""))


def extract_tokens(normalized_text: Column | str) -> Column:
    """Return the sorted, distinct alphabetic and numeric tokens in normalized text; "900ml" yields two."""
    return sort_array(
        array_distinct(regexp_extract_all(normalized_text, lit("[a-z]+|[0-9]+"), 0))
    )


def extract_stems(normalized_text: Column | str) -> Column:
    """Return the distinct word stems in normalized text; a word and its abbreviation have the same stem."""
    return array_distinct(
        regexp_extract_all(
            normalized_text, lit(f"([a-z]{{3,{_STEM_LENGTH}}})[a-z]*"), 1
        )
    )


def extract_numbers(normalized_text: Column | str) -> Column:
    """Return the distinct digit sequences in normalized text."""
    return array_distinct(regexp_extract_all(normalized_text, lit("[0-9]+"), 0))


def keep_alphanumeric(normalized_text: Column | str) -> Column:
    """Remove all characters except a-z and 0-9 from normalized text."""
    return regexp_replace(normalized_text, "[^a-z0-9]+", "")


def extract_trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams; empty for text shorter than three characters."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two deduplicated arrays; 0 if both are empty."""
    total_size = size(left) + size(right)
    return let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / greatest(total_size - overlap, lit(1)),
    )
