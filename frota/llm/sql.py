"""DuckDB reference queries used to test the URL filtering and benchmark overlap jobs."""

import string

from frota.llm.url_filter import SOFT_TERMS, STRICT_TERMS

_CASES = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

URL_VERDICTS = rf"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_CASES}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract_all(lower(url_decode(coalesce(url, ''))), '\pL+') AS words,
           list_sort(list_intersect(words, {list(STRICT_TERMS)})) AS strict_hits,
           list_sort(list_intersect(words, {list(SOFT_TERMS)})) AS soft_hits,
           len(strict_hits) + len(soft_hits) / 2 AS weight
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(rules.verdict, if(weight >= 1, 'block', 'allow')) AS verdict,
       weight, strict_hits, soft_hits
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), {_CASES}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
), texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), onwards AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), passages AS (
    SELECT doc_id, place, array_to_string(words[:size], ' ') AS passage
    FROM onwards JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::TEXT)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
