"""Normalize vehicle and insurer names for exact join keys and fuzzy matching."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from frota.functions.text import (
    fold,
    null_if_empty,
    normalize_whitespace,
    strip_accents,
    trim,
)

# Maps normalized brand aliases to canonical brand names.
BRAND_ALIASES = {
    "VW": "VOLKSWAGEN",
    "VOLKS": "VOLKSWAGEN",
    "GM": "CHEVROLET",
    "CHEV": "CHEVROLET",
    "MB": "MERCEDES-BENZ",
    "MERCEDES": "MERCEDES-BENZ",
    "MERCEDES BENZ": "MERCEDES-BENZ",
}

# Engine, transmission and fuel terms, which sources include inconsistently in model names.
TECHNICAL_WORDS = tuple(
    "16V 8V FLEX MT AT CVT TURBO TSI MPI GASOLINA ALCOOL ETANOL DIESEL HIBRIDO HYBRID".split()
)

# Multi-word brands, which must not be split after the first word.
COMPOUND_BRANDS = (
    "ALFA ROMEO",
    "MERCEDES BENZ",
    "MERCEDES-BENZ",
    "ROLLS ROYCE",
    "LAND ROVER",
    "AGRALE CAMINHOES",
    "AGRALE TRATORES",
    "CHERY EQ",
)

# Anything but an ASCII letter or digit. Java matches this far faster than three character ranges.
_NOT_ALNUM = r"\P{Alnum}"


def clean_brand(brand: Column) -> Column:
    """Trim and uppercase a brand, preserving accents, to match the silver tables."""
    return F.upper(trim(brand))


def join_key(*parts: Column) -> Column:
    """Build the cross-source join key: ``Citroën``, ``C3`` becomes ``citroen_c3``.

    The key is null if any part is null. Leading and trailing separators are kept as underscores.
    """
    return F.regexp_replace(F.lower(_concat_unaccented(parts)), _NOT_ALNUM + "+", "_")


def join_key_as_written(*parts: Column) -> Column:
    """Build the legacy key, with uppercase as separators: ``Citroën C3`` becomes ``_itroen_3``."""
    return F.regexp_replace(_concat_unaccented(parts), "[^a-z0-9]+", "_")


def clean_vehicle_name(
    brand: Column, model: Column, key: Callable[..., Column] = join_key
) -> Column:
    """Return a struct of the cleaned ``marca`` and ``modelo``, and their ``chave_join``."""
    brand, model = clean_brand(brand), trim(model)
    key_col = key(brand, model).alias("chave_join")
    return F.struct(brand.alias("marca"), model.alias("modelo"), key_col)


def _concat_unaccented(parts: Sequence[Column]) -> Column:
    delimited_parts = [
        col for part in parts for col in (F.lit(" "), strip_accents(part))
    ]
    return F.concat(*delimited_parts[1:])


def model_slug(model: Column) -> Column:
    """Build a lowercase slug, replacing each character outside ``[A-Za-z0-9]`` with ``_``."""
    return F.lower(F.regexp_replace(model, _NOT_ALNUM, "_"))


def model_key(model: Column) -> Column:
    """Build the price-to-quote join key (quotes have no brand): the slug with ``_`` collapsed."""
    return F.lower(F.regexp_replace(model, _NOT_ALNUM + "+", "_"))


def standard_insurer(insurer: Column) -> Column:
    """Normalize an insurer name to single-spaced, unaccented uppercase, or null if blank."""
    return null_if_empty(F.upper(normalize_whitespace(strip_accents(insurer))))


def normalize_state_code(state: Column) -> Column:
    """Trim and uppercase a state code, returning null if it is blank."""
    return null_if_empty(F.upper(trim(state)))


def normalize_text(name: Column) -> Column:
    """Normalize to single-spaced uppercase ASCII letters and digits. Null becomes an empty string.

    Leading or trailing punctuation leaves a space, so ``VW.`` does not match the alias ``VW``.
    """
    ascii_name = F.upper(trim(fold(name)))
    return F.coalesce(F.regexp_replace(ascii_name, _NOT_ALNUM + "+", " "), F.lit(""))


def canonical_brand(
    brand: Column, aliases: Mapping[str, str] = BRAND_ALIASES
) -> Column:
    """Normalize a brand and map it to its canonical name if it exactly matches an alias."""
    normalized = normalize_text(brand)
    alias_map = F.create_map(
        *[F.lit(name) for pair in aliases.items() for name in pair]
    )
    return F.coalesce(F.try_element_at(alias_map, normalized), normalized)


def core_model(model: Column, stop_words: Sequence[str] = TECHNICAL_WORDS) -> Column:
    """The normalized model without technical words: ``Gol 1.0 Flex 8V`` gives ``GOL 1 0``."""
    words = F.split(normalize_text(model), " ")
    return F.array_join(F.filter(words, lambda word: ~word.isin("", *stop_words)), " ")


def normalize_label(label: Column) -> Column:
    """Normalize a label to single-spaced uppercase ASCII, preserving punctuation."""
    return F.upper(normalize_whitespace(fold(label)))


def split_brand_model(
    label: Column, compounds: Sequence[str] = COMPOUND_BRANDS
) -> Column:
    """Split ``normalize_label`` output like ``VW - GOL`` into a struct of ``marca`` and ``modelo``.

    The brand ends at the first spaced hyphen, else after a compound brand, else after one word.
    """

    def build_struct(brand: Column, prefix_length: Column) -> Column:
        return F.struct(
            brand.alias("marca"), F.substr(label, prefix_length + 1).alias("modelo")
        )

    def split_on(separator: str) -> Column:
        brand = F.substring_index(label, separator, 1)
        return build_struct(brand, F.length(brand) + len(separator))

    split_expr = F.when(label.contains(" - "), split_on(" - "))
    for brand in sorted(compounds, key=len, reverse=True):
        brand_model = build_struct(
            F.lit(brand.replace("-", " ")), F.lit(len(brand) + 1)
        )
        split_expr = split_expr.when(label.startswith(brand + " "), brand_model)
    return split_expr.otherwise(split_on(" "))
