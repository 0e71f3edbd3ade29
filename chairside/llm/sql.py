"""Brute-force DuckDB reference SQL for the deduplication queries, intended for small tables with unique ids."""

_WORDS_CTE = r"""
worded AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents)"""

# Given symmetric edges in `links` (id, partner), compute each linked id's degree and the minimum id in its component.
_COMPONENTS_CTE = """
reach(id, reached) AS (
    SELECT id, id FROM links GROUP BY id HAVING id < min(partner)
    UNION
    SELECT partner, reached FROM reach JOIN links USING (id)
),
classes AS (
    SELECT * FROM (SELECT id, min(reached) AS smallest FROM reach GROUP BY id)
    JOIN (SELECT id, count(*) AS n_links FROM links GROUP BY id) USING (id)
)"""

REPEATED_BYTES = """
WITH listed AS (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents),
placed AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM listed),
strings AS (
    SELECT doc_id, place, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 199 FOLLOWING
    ) AS string, byte
    FROM placed
),
judged AS (
    SELECT doc_id, place, byte, strlen(string) = 400 AND count(*) OVER (PARTITION BY md5_number(string)) > 1 AS repeats
    FROM strings
),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS gone FROM judged),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PHRASES = f"""
WITH {_WORDS_CTE},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 13 AS whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, whole AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats FROM phrases),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_COPY_CLASSES = f"""
WITH RECURSIVE {_WORDS_CTE},
ngrams AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS ngram
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place FROM worded WHERE len(words) > 0)
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams),
links AS MATERIALIZED (
    SELECT one.doc_id AS id, other.doc_id AS partner
    FROM sized one JOIN sized other ON one.ngram = other.ngram AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), {_COMPONENTS_CTE}
SELECT doc_id, coalesce(smallest, doc_id) AS class_id, coalesce(n_links, 0) AS n_links
FROM documents LEFT JOIN classes ON id = doc_id
"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT one.vec_id AS id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
), {_COMPONENTS_CTE}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(smallest, vec_id) AS component_id,
       vec_id = component_id AS kept
FROM embeddings LEFT JOIN classes ON id = vec_id
"""
