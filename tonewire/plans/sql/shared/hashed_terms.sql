-- text_terms with each term's signed MurmurHash3 (x86, 32 bits, seed 42) and its bucket of 10,000.
-- The numbers are the published constants of that hash function.
WITH held AS ({{text_terms}}),
blocks AS (
    SELECT term,
           list_transform(range(0, length(term) + 1, 4), lambda start:
               (ascii(term[start + 1]) + 256 * ascii(term[start + 2])
                + 65536 * ascii(term[start + 3]) + 16777216 * ascii(term[start + 4]))::HUGEINT
               * 3432918353 % 4294967296) AS scaled
    FROM (SELECT DISTINCT term FROM held)
),
mixed AS (
    SELECT term,
           list_transform(scaled, lambda k: ((k << 15) | (k >> 17)) * 461845907 % 4294967296) AS ks
    FROM blocks
),
folded AS (
    SELECT term, ks[-1] AS tail,
           list_reduce(list_prepend(42::HUGEINT, ks[:len(ks) - 1]), lambda h, k:
               (((xor(h, k) << 13) | (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296) AS body
    FROM mixed
),
finished AS (
    SELECT term,
           xor(xor(body, tail), length(term)) AS h1,
           xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2,
           xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3,
           xor(h3, h3 >> 16) AS h4,
           (h4 - (h4 >> 31) * 4294967296)::BIGINT AS term_hash
    FROM folded
)
SELECT text, term, tf, term_hash, (term_hash % 10000 + 10000) % 10000 AS bucket_no
FROM held JOIN finished USING (term)
