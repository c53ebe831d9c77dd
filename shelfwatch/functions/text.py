"""Unicode-aware cleaning and comparison of names."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII separator control characters.
_WHITESPACE_CHARS = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Cherokee is the only script that case-folds to uppercase.
_CHEROKEE_CAPITALS = "".join(map(chr, range(0x13A0, 0x13F6)))

# Maps accented lowercase Latin and Greek letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x400), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}

# Fallback report name for products whose name has no usable characters.
_DEFAULT_SLUG = "reporte"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` strips only ASCII spaces."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def name_key(name: Column | str) -> Column:
    """Build a comparison key for a name by normalizing whitespace and applying full case folding."""
    normalized = F.trim(F.regexp_replace(name, f"{_WHITESPACE_PATTERN}+", " "))
    # Round-tripping through uppercase expands letters such as ß, but would turn the dotless ı into i.
    # All tabs have been replaced by now, so a tab is a safe placeholder for that letter.
    expanded = F.upper(F.replace(F.lower(normalized), F.lit("ı"), F.lit("\t")))
    folded = F.lower(F.replace(expanded, F.lit("\t"), F.lit("ı")))
    return F.translate(
        folded, "ς" + _CHEROKEE_CAPITALS.lower(), "σ" + _CHEROKEE_CAPITALS
    )


def fold_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, matching how the catalogue is searched and sorted."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def slug(name: Column | str) -> Column:
    """Convert a name to a non-empty, filename-safe slug."""
    sanitized = F.regexp_replace(
        F.regexp_replace(name, _WHITESPACE_PATTERN, "_"), r"[^\p{L}\p{N}_-]", ""
    )
    return F.regexp_replace(F.btrim(sanitized, F.lit("_")), r"\A\z", _DEFAULT_SLUG)


def words(name: Column | str) -> Column:
    """Tokenize a name into sorted, distinct, case-folded words without accents or punctuation."""
    unaccented = F.translate(
        name_key(name),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    normalized = F.regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", "")
    return F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        )
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams, or an empty array if the text has fewer than three code points."""
    length = F.length(text)
    ngrams = F.transform(
        F.sequence(F.lit(1), length - 2), lambda start: F.substring(text, start, 3)
    )
    return F.when(length >= 3, F.array_distinct(ngrams)).otherwise(F.array())
