"""Detect, redact and pseudonymize PII: licence plates (placa) and taxpayer numbers (CPF)."""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex for each PII type, in redaction order.
PII_FORMATS = {
    "cpf": r"\d{11}|\d{3}\.\d{3}\.\d{3}-\d{2}",
    "placa": r"[A-Za-z]{3}-?\d[A-Za-z\d]\d{2}",
}

# The same formats with no adjacent letter or digit. Java scans several times faster when a
# pattern starts with a character, so the lookbehind comes after the first character.
PII_PATTERNS = {
    "cpf": r"\d(?<!\p{Alnum}.)\d\d(?:\d{8}|\.\d{3}\.\d{3}-\d\d)(?!\p{Alnum})",
    "placa": r"\p{Alpha}(?<!\p{Alnum}.)\p{Alpha}{2}-?\d\p{Alnum}\d\d(?!\p{Alnum})",
}

# Every PII match contains this pattern, so one cheap search rules out most values.
_PREFILTER_PATTERN = r"\d\p{Alnum}\d[\d.]"

_SHA256_BLOCK = 64
_TOKEN_LENGTH = 32


def cpf_digits(cpf: Column) -> Column:
    """Strip non-digits from a CPF, returning null unless exactly 11 digits remain."""
    digits = F.regexp_replace(cpf, r"\D+", "")
    return F.when(F.length(digits) == 11, digits)


def count_pii_matches(text: Column) -> Column:
    """Return a struct of match counts per PII type. May be null if there are no matches."""
    counts = [
        F.regexp_count(text, F.lit(PII_PATTERNS[name])).alias(name)
        for name in PII_PATTERNS
    ]
    return F.when(text.rlike(_PREFILTER_PATTERN), F.struct(*counts))


def redact(text: Column) -> Column:
    """Replace every PII match in free text with ``[CPF]`` or ``[PLACA]``."""
    for name, pattern in PII_PATTERNS.items():
        text = F.regexp_replace(text, pattern, f"[{name.upper()}]")
    return text


def redact_message(message: str) -> str:
    """Apply the ``redact`` rules to a Python string, such as an error message to be logged."""
    for name, pattern in PII_FORMATS.items():
        message = re.sub(
            rf"(?a)(?<![^\W_])(?:{pattern})(?![^\W_])", f"[{name.upper()}]", message
        )
    return message


def mask_alphanumeric(text: Column) -> Column:
    """Replace every ASCII letter and digit with an asterisk, preserving the value's format."""
    return F.regexp_replace(text, r"\p{Alnum}", "*")


def derive_hmac_keys(secret: str) -> tuple[bytes, bytes]:
    """Derive the inner and outer HMAC keys from a secret."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).digest().ljust(_SHA256_BLOCK, b"\0")
    return bytes(byte ^ 0x36 for byte in key), bytes(byte ^ 0x5C for byte in key)


def pseudonymize_value(text: Column, inner_key: Column, outer_key: Column) -> Column:
    """Return 128 bits of the text's HMAC-SHA-256, encoded as letters so no part looks numeric.

    An unkeyed hash would be unsafe because the CPF space is small enough to brute-force.
    """
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, text.cast("binary")), 256))
    digest = F.sha2(F.concat(outer_key, inner_digest), 256)
    return F.translate(
        F.substring(digest, 1, _TOKEN_LENGTH), "0123456789", "ghijklmnop"
    )
