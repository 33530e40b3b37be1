"""Brute-force name normalization and matching, used as a reference for testing the Spark jobs."""

import re
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from functools import cache

# Brand aliases, and the stop words removed from model names.
BRAND_ALIASES = {
    **dict.fromkeys(["VW", "VOLKS"], "VOLKSWAGEN"),
    **dict.fromkeys(["GM", "CHEV"], "CHEVROLET"),
    **dict.fromkeys(["MB", "MERCEDES", "MERCEDES BENZ"], "MERCEDES-BENZ"),
}
TECHNICAL_WORDS = set(
    "16V 8V FLEX MT AT CVT TURBO TSI MPI GASOLINA ALCOOL ETANOL DIESEL HIBRIDO HYBRID".split()
)


def fold_to_ascii(text):
    for ligature, letters in {"ß": "ss", "æ": "ae", "Æ": "AE"}.items():
        text = text.replace(ligature, letters)
    letters = (
        c
        for c in unicodedata.normalize("NFD", text)
        if unicodedata.category(c)[0] != "M"
    )
    return "".join(c if c.isascii() else " " for c in letters)


def clean(name):
    return re.sub("[^A-Z0-9]+", " ", fold_to_ascii(name or "").upper().strip())


def normalize_name(brand, model):
    tokens = [token for token in clean(model).split() if token not in TECHNICAL_WORDS]
    return BRAND_ALIASES.get(clean(brand), clean(brand)), " ".join(tokens)


@cache
def ratio(a, b):
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[j])
            )
    return 200 * row[-1] / max(len(a) + len(b), 1)


def partial_ratio(a, b):
    return max(
        ratio(shorter, longer[max(start, 0) : start + len(shorter)])
        for shorter, longer in ((a, b), (b, a))
        if len(shorter) <= len(longer)
        for start in range(1 - len(shorter), len(longer))
    )


@cache
def similarity(a, b):
    if not a.strip() or not b.strip():
        return 0.0
    sorted_a, sorted_b = (" ".join(sorted(text.split())) for text in (a, b))
    shared_tokens = sorted(set(a.split()) & set(b.split()))
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    if length_ratio < 1.5:
        intersection = " ".join(shared_tokens)
        full_a, full_b = (
            " ".join(shared_tokens + sorted(set(t.split()) - set(shared_tokens)))
            for t in (a, b)
        )
        token_set_ratio = max(
            ratio(intersection, full_a),
            ratio(intersection, full_b),
            ratio(full_a, full_b),
        )
        return max(
            ratio(a, b), 0.95 * ratio(sorted_a, sorted_b), 0.95 * token_set_ratio
        )
    scale = 0.9 if length_ratio < 8 else 0.6
    partial_token_ratio = 100 if shared_tokens else partial_ratio(sorted_a, sorted_b)
    return max(
        ratio(a, b), scale * partial_ratio(a, b), 0.95 * scale * partial_token_ratio
    )


def most_similar(name, candidates, top_k):
    ranked = sorted(
        candidates,
        key=lambda candidate: (-round(similarity(name, candidate), 9), candidate),
    )
    return [(candidate, similarity(name, candidate)) for candidate in ranked[:top_k]]


def catalog_by_brand(spellings):
    """Map normalized brand -> normalized model -> first raw spelling in sort order (nulls last)."""
    catalog = defaultdict(dict)
    for spelling in sorted(
        spellings, key=lambda pair: [(part is None, part) for part in pair]
    ):
        brand, model = normalize_name(*spelling)
        catalog[brand].setdefault(model, spelling)
    return catalog


def model_candidates(brand, model, catalog, max_brands=5):
    """Return (brand rank, catalog brand, catalog model, brand score, model score) rows."""
    rows = []
    for rank, (candidate_brand, brand_score) in enumerate(
        most_similar(brand, catalog, max_brands), 1
    ):
        [(best_model, model_score)] = most_similar(model, catalog[candidate_brand], 1)
        rows.append(
            (rank, *catalog[candidate_brand][best_model], brand_score, model_score)
        )
    return rows


def find_best_match(name, catalog, weights=(0.6, 0.4), max_brands=5):
    """Return the best catalog brand and model with unrounded composite, brand and model scores.

    Return None if the catalog is empty.
    """
    candidates = model_candidates(*normalize_name(*name), catalog, max_brands)
    scored = [
        (
            brand,
            model,
            weights[0] * brand_score + weights[1] * model_score,
            brand_score,
            model_score,
        )
        for _, brand, model, brand_score, model_score in candidates
    ]
    return max(scored, key=lambda row: round(row[2], 9), default=None)


def build_match_row(
    name, catalog, weights=(0.6, 0.4), thresholds=(85, 70), max_brands=5
):
    best_match = find_best_match(name, catalog, weights, max_brands)
    if best_match is None:
        return (*name, None, None, 0.0, 0.0, 0.0, "REVISAR", "no_candidates")
    thresholds_met = sum(
        round(best_match[2], 9) >= threshold for threshold in thresholds
    )
    scores = [
        float(Decimal(f"{score:.9f}").quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for score in best_match[2:]
    ]
    status = ("REVISAR", "REVISAR_RAPIDO", "MATCH_ALTO")[thresholds_met]
    return (*name, *best_match[:2], *scores, status, "brand+model_composite")
