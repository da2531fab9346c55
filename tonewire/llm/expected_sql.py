"""Brute-force DuckDB reference implementations of four corpus queries, for small tables."""

# Text is hex-encoded, so each byte is two digits.
REPEATED_PASSAGES_SQL = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
pieces AS (
    SELECT doc_id, first, substr(digits, 2 * first + 1, 2 * (256 + 49)) AS digits
    FROM (SELECT *, unnest(range(0, length(digits) // 2, 256)) AS first FROM texts)
),
strings AS (
    SELECT doc_id, first + step AS start, substr(digits, 2 * step + 1, 100) AS string
    FROM (SELECT *, unnest(range(length(digits) // 2 - 49)) AS step FROM pieces)
),
repeats AS (
    SELECT doc_id, start FROM strings QUALIFY doc_id > min(doc_id) OVER (PARTITION BY string)
),
gaps AS (
    SELECT doc_id, is_repeat, start AS gap_end,
           lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS gap_start
    FROM (SELECT *, true AS is_repeat FROM repeats
          UNION ALL SELECT doc_id, length(digits) // 2, false FROM texts)
    QUALIFY gap_start IS NULL OR gap_start < gap_end
),
cleaned AS (
    SELECT doc_id, any_value(length(digits)) // 2 AS n_bytes,
           count(*) FILTER (is_repeat) AS n_spans,
           unhex(string_agg(digits[2 * coalesce(gap_start, 0) + 1 : 2 * gap_end], ''
                            ORDER BY gap_end)) AS kept
    FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
       sha256(kept) AS kept_sha256
FROM cleaned
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: coalesce(x, 0)::DOUBLE) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id AS a, b.vec_id AS b FROM vectors a, vectors b
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, b FROM reached JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
                                 lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])))
           AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
overlaps_of_pairs AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM overlaps_of_pairs JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""

BOILERPLATE_FREE_DOCUMENTS_SQL = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g') AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))
),
judged AS (
    SELECT *, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS goes
    FROM lines
)
SELECT doc_id,
       if(count(line) > 0,
          coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), ''), NULL) AS text,
       count(*) FILTER (goes) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
