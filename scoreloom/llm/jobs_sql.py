"""DuckDB reference queries for the parts of the corpus jobs expressible in SQL, using the same input tables."""

TEXT_MEASURES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS repeats FROM covered GROUP BY doc_id) USING (doc_id)
"""

ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS original,
        unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1] FOR i IN range(32)], ''
    ) AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to,
    coalesce(replace(nullif(url, ''), ' ', '%20'), 'about:blank') AS url
FROM payloads
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.steps, found.steps)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id <> found.vec_id WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

# Mask non-ASCII characters first so that case-insensitive matching applies only to ASCII letters.
SECRET_COUNTS = r"""
WITH matches AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[^[:ascii:]]', '?', 'g') AS body,
        regexp_extract_all(
            body, '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2
        ) AS assigned
    FROM documents
)
SELECT doc_id, len([found FOR found IN assigned IF length(found) >= 6]) AS n_assign,
    len([found FOR found IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(found) >= 20]) AS n_access,
    len([found FOR found IN regexp_extract_all(body, '[0-9a-f]+') IF length(found) >= 24]) AS n_hex
FROM matches
"""
