"""Column expressions that normalise names for matching."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, regexp_replace, translate, trim

# Cyrillic and stroked letters have no accent to strip, so map each to the closest Latin letter.
_TRANSLITERATION_SOURCE = "абвгдежзиклмнопрстуфхцчшщыэюяøłđ"
_TRANSLITERATION_TARGET = "abvgdezziklmnoprstufhccssyeuaold"


def without_accents(name: Column | str) -> Column:
    """Apply NFKD and strip combining marks. Uses Arrow, as Spark lacks Unicode normalisation."""

    @arrow_udf("string")
    def strip_accents(names: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(names, "NFKD"), r"\pM", "")

    return strip_accents(name)


def normalize_name(name: Column | str) -> Column:
    """Lowercase the name, collapse runs of whitespace and trim it."""
    return trim(regexp_replace(lower(name), r"\s+", " "))


def name_key(normalized_name: Column | str) -> Column:
    """Transliterate a normalised name to Latin and reorder "family, given" as "given family"."""
    return regexp_replace(
        translate(normalized_name, _TRANSLITERATION_SOURCE, _TRANSLITERATION_TARGET),
        "^([^,]+), (.+)$",
        "$2 $1",
    )
