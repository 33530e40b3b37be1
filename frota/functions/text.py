"""Whitespace and accent normalization for Brazilian Portuguese text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim strips only spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Portuguese accented letters, and the unaccented letters that replace them in join keys.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
UNACCENTED = "aaaaaeeeeiiiiooooouuuuc"

# Latin letters with no Unicode decomposition, and their usual ASCII transliterations.
STROKED = {"ø": "o", "đ": "d", "ð": "d", "ł": "l", "ħ": "h", "ŧ": "t", "ı": "i"}
LIGATURES = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE"}

_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space, and trim."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or whitespace-only. Never returns null."""
    return ~text.rlike(r"(?U)\S").eqNullSafe(True)


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def strip_accents(text: Column) -> Column:
    """Remove Portuguese accents only. Other letters, such as ``ñ``, are unchanged."""
    unaccented = F.translate(
        text, ACCENTED + ACCENTED.upper(), UNACCENTED + UNACCENTED.upper()
    )
    return _convert_if_non_ascii(text, unaccented)


def fold(text: Column) -> Column:
    """Fold text to ASCII: strip Latin diacritics and replace other non-ASCII with spaces."""
    folded = F.translate(text, *_build_latin_translation())
    for ligature, replacement in LIGATURES.items():
        folded = F.replace(folded, F.lit(ligature), F.lit(replacement))
    folded = F.regexp_replace(F.regexp_replace(folded, r"\p{M}", ""), r"\P{ASCII}", " ")
    return _convert_if_non_ascii(text, folded)


def _convert_if_non_ascii(text: Column, converted: Column) -> Column:
    """Skip a slow character-by-character conversion for the many values that are plain ASCII."""
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(converted)


@cache
def _build_latin_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map Latin letters with diacritics to base letters."""
    base_letters = STROKED | {
        letter.upper(): base.upper() for letter, base in STROKED.items()
    }
    for block in _LATIN_BLOCKS:
        for letter in map(chr, block):
            base = unicodedata.normalize("NFD", letter)[0]
            if base != letter:
                base_letters[letter] = base_letters.get(base, base)
    return "".join(base_letters), "".join(base_letters.values())
