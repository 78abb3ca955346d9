"""Brute-force DuckDB reference queries for the corpus jobs with exact results."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_REACHABLE_CTE = """reached(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
)"""

EXACT_DUPLICATES = f"""
SELECT doc_id,
       max(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       doc_id = max(doc_id) OVER equals AS kept,
       text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT}) AS text_sha256 FROM documents)
WINDOW equals AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
split AS (SELECT doc_id AS id, {_WORDS} AS words FROM documents),
sets AS (
    SELECT id, list_distinct([
        array_to_string(words[place : place + 4], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM split
),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.id, b.id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
{_REACHABLE_CTE}
SELECT id AS doc_id,
       len(shingles) AS n_shingles,
       coalesce((SELECT min(other) FROM reached WHERE reached.id = sets.id), id) AS component_id
FROM sets
"""

# Covers only the language model score columns that don't depend on sampling.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS}, ' ')) AS token FROM documents
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""
