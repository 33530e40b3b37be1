"""Reference implementations of the fuzzy matching jobs, comparing all name-candidate pairs."""

import re
from collections import Counter, defaultdict
from functools import cache

from tests.brute_force import names
from tests.support import parse_timestamp, run_reference_sql, read_rows, records

# Translation table for stripping accents from join keys.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
UNACCENTED = "aaaaaeeeeiiiiooooouuuuc"

_SOURCES = {"raw_fipe": "modelo", "raw_susep": "modelo_susep"}
_PAIR_COLUMNS = ("susep_marca", "susep_modelo", "fipe_marca", "fipe_modelo")


def join_key(*parts):
    if None in parts:
        return None
    unaccented = " ".join(parts).lower().translate(str.maketrans(ACCENTED, UNACCENTED))
    return re.sub("[^a-z0-9]+", "_", unaccented)


def _nulls_last(values):
    return [(value is None, value) for value in values]


@cache
def _spellings(source, table, before=parse_timestamp("9999-01-01")):
    rows = (row for row in read_rows(source, table) if row["data_ingestao"] < before)
    return Counter((row["marca"], row[_SOURCES[table]]) for row in rows)


def _catalog(source, *before):
    return names.catalog_by_brand(_spellings(source, "raw_fipe", *before))


def _normalized_theft(source):
    return {names.normalize_name(*name) for name in _spellings(source, "raw_susep")}


def name_normalization(source):
    return [
        (table, *name, *names.normalize_name(*name), row_count)
        for table in _SOURCES
        for name, row_count in _spellings(source, table).items()
    ]


def trim_attributes(source):
    fuels = "FLEX GASOLINA ALCOOL ETANOL DIESEL HIBRIDO HYBRID ELETRICO".split()
    gearboxes = dict.fromkeys(["MT", "MEC."], "manual")
    gearboxes |= dict.fromkeys(["AT", "CVT", "AUT."], "automatico")
    for model in {model for _, model in _spellings(source, "raw_fipe")} - {None}:
        family, *trim_tokens = names.fold_to_ascii(model).upper().split() or [None]
        engine = next(
            (token for token in trim_tokens if re.fullmatch(r"\d\.\d", token)), None
        )
        fuel = next((token for token in trim_tokens if token in fuels), None)
        gearbox = next(
            (gearboxes[token] for token in trim_tokens if token in gearboxes), None
        )
        yield model, family, " ".join(trim_tokens) or None, engine, fuel, gearbox


def brand_candidates(source):
    catalog = _catalog(source)
    return [
        (brand, rank, *candidate)
        for brand in {brand for brand, _ in _normalized_theft(source)}
        for rank, candidate in enumerate(names.most_similar(brand, catalog, 5), 1)
    ]


def model_candidates(source):
    catalog = _catalog(source)
    return [
        (*name, *candidate)
        for name in _normalized_theft(source)
        for candidate in names.model_candidates(*name, catalog)
    ]


@cache
def match_names(source, *before):
    catalog = _catalog(source, *before)
    return [
        names.build_match_row(name, catalog)
        for name in _spellings(source, "raw_susep", *before)
    ]


def match_incremental(source):
    previous_matches = {
        row[:2]: row[2:4] for row in match_names(source, parse_timestamp("2025-03-01"))
    }
    for row in match_names(source):
        change_type = "kept" if previous_matches.get(row[:2]) == row[2:4] else "updated"
        yield *row, change_type if row[:2] in previous_matches else "inserted"


def review_queue(source):
    queue = sorted(
        match_names(source), key=lambda row: (row[7], -row[4], _nulls_last(row[:2]))
    )
    return [(rank, *row[:5], row[7], rank <= 15) for rank, row in enumerate(queue, 1)]


def name_crosswalk(source):
    def clean_name(brand, model):
        return brand and brand.strip().upper(), model and model.strip()

    pairs = {
        (clean_name(*row[2:4]), clean_name(*row[:2])) for row in match_names(source)
    }
    return [
        (*a, *b, join_key(*a), join_key(a[0]), join_key(*b), join_key(b[0]))
        for a, b in pairs
    ]


def conformed_vehicle_360(source):
    catalog = _catalog(source)
    bands = records(run_reference_sql(source, "risk_bands"))
    theft_by_key = {
        row["chave_join"]: row
        for row in records(run_reference_sql(source, "silver_theft"))
    }
    fuzzy_matches = defaultdict(list)
    for key, row in theft_by_key.items():
        best_match = names.find_best_match((row["marca"], row["modelo"]), catalog)
        if best_match and round(best_match[2], 9) >= 85 and join_key(*best_match[:2]):
            fuzzy_matches[join_key(*best_match[:2])].append(
                (-round(best_match[2], 9), key)
            )
    for row in records(run_reference_sql(source, "vehicle_360")):
        key = row["chave_join"]
        if key in theft_by_key:
            yield *row.values(), key, "exact"
        elif key in fuzzy_matches:
            theft_row = theft_by_key[min(fuzzy_matches[key])[1]]
            measures = (
                "indice_roubo_pct",
                "sinistro_rate_pct",
                "veiculos_expostos",
                "sinistros",
            )
            row |= {name: theft_row[name] for name in measures}
            row["susep_data_extracao"] = theft_row["data_extracao"]
            for risk in [
                theft_row[name] for name in measures[:2] if theft_row[name] is not None
            ][:1]:
                [row["risco_bucket"]] = (
                    b["band"] for b in bands if b["low"] <= risk < b["high"]
                )
            yield *row.values(), theft_row["chave_join"], "fuzzy"
        else:
            yield *row.values(), None, "none"


def _similarity_scores(review):
    pair = [review[name] for name in _PAIR_COLUMNS]
    return tuple(
        map(
            names.similarity,
            names.normalize_name(*pair[:2]),
            names.normalize_name(*pair[2:]),
        )
    )


def name_similarity(source):
    return [
        (row["review_id"], *_similarity_scores(row))
        for row in read_rows(source, "match_reviews")
    ]


def match_threshold_curve(source):
    reviews = [
        (*_similarity_scores(row), row["aprovado"])
        for row in read_rows(source, "match_reviews")
    ]
    num_approved = sum(verdict is True for *_, verdict in reviews)
    for threshold in range(101):
        accepted_counts = Counter(
            v for b, m, v in reviews if 0.6 * b + 0.4 * m >= threshold - 1e-9
        )
        true_positives = accepted_counts[True]
        false_positives = accepted_counts[False]
        precision = (
            true_positives / (true_positives + false_positives)
            if true_positives + false_positives
            else None
        )
        recall = true_positives / num_approved if num_approved else None
        yield threshold, true_positives, false_positives, num_approved - true_positives, precision, recall


def _latest_verdicts(source):
    """Return the latest verdict for each pair, ordered from least to most recently reviewed."""
    verdicts = {}
    min_timestamp = parse_timestamp("0001-01-01")
    reviews = read_rows(source, "match_reviews")
    for row in sorted(
        reviews, key=lambda row: (row["revisado_em"] or min_timestamp, row["review_id"])
    ):
        pair = tuple(row[name] for name in _PAIR_COLUMNS)
        if None not in (*pair, row["aprovado"]):
            verdicts.pop(pair, None)
            verdicts[pair] = row["aprovado"]
    return verdicts


def crosswalk_review_merge(source):
    verdicts = _latest_verdicts(source)
    approved_pairs = {pair[:2]: pair for pair, verdict in verdicts.items() if verdict}
    for row in match_names(source):
        if row[:2] in approved_pairs:
            yield *approved_pairs[row[:2]], "approved"
        elif row[:4] in verdicts:
            yield *row[:2], None, None, "rejected"
        else:
            yield *row[:4], "automatic" if row[7] == "MATCH_ALTO" else "pending"


def name_clusters(source):
    clusters = {}
    for pair, approved in _latest_verdicts(source).items():
        keys = join_key(*pair[:2]), join_key(*pair[2:])
        a, b = (clusters.setdefault(key, {key}) for key in keys)
        if approved:
            clusters |= dict.fromkeys(a | b, a | b)
    return [(key, min(cluster), len(cluster)) for key, cluster in clusters.items()]


def brand_alias_suggestions(source):
    verdict_counts = defaultdict(Counter)
    for pair, approved in _latest_verdicts(source).items():
        verdict_counts[
            names.normalize_name(*pair[:2])[0], names.normalize_name(*pair[2:])[0]
        ][approved] += 1
    return [
        (a, b, counts[True], counts[False])
        for (a, b), counts in verdict_counts.items()
        if a and b and a != b and counts[True] > counts[False]
    ]
