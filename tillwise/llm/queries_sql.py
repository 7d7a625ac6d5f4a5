"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
)"""


def _build_shingles_sql(table: str, key: str, width: int) -> str:
    return f"""
    SELECT DISTINCT {key}, unnest(list_transform(
        range(1, greatest(len(words) - {width}, 0) + 2),
        lambda i: array_to_string(words[i : i + {width} - 1], ' ')
    )) AS shingle
    FROM {table} WHERE len(words) > 0"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_WORDS_CTE}, shingles AS ({_build_shingles_sql("words", "doc_id", 4)}
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sharing AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT sharing.doc_id, other
    FROM sharing JOIN sizes a ON a.doc_id = sharing.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

# Only valid for benchmark items with at least five words.
BENCHMARK_LEAKS = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM benchmark
), held AS ({_build_shingles_sql("texts", "doc_id", 5)}
), wanted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM ({_build_shingles_sql("items", "item_id", 5)})
)
SELECT doc_id, item_id, count(*) / size AS containment
FROM held JOIN wanted USING (shingle)
GROUP BY doc_id, item_id, size HAVING 5 * count(*) >= 4 * size
"""

# Matches `language_model_scores` except for the sampled model's score. CRC-32 is computed bitwise.
TOKEN_COUNT_SCORES = f"""
WITH RECURSIVE {_WORDS_CTE}, crc AS (
    SELECT doc_id, doc_id::VARCHAR AS digits, 0 AS bits, 4294967295 AS state FROM documents
    UNION ALL
    SELECT doc_id, digits, bits + 1,
        xor(state >> 1, 3988292384 * (xor(state, ascii(digits[bits // 8 + 1]) >> bits % 8) & 1))
    FROM crc WHERE bits < 8 * length(digits)
), tokens AS (
    SELECT doc_id, xor(state, 4294967295) % 5 = 1 AS held_out, unnest(words || ['']) AS token
    FROM words JOIN crc USING (doc_id) WHERE bits = 8 * length(digits)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
