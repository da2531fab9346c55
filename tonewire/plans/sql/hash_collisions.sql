WITH texts AS ({{examples}}),
sizes AS (SELECT unnest([1000, 10000, 100000, 1000000])::BIGINT AS n_buckets),
placed AS (
    SELECT term, term_hash, tf, unnest((SELECT list(n_buckets) FROM sizes)) AS n_buckets
    FROM texts JOIN ({{hashed_terms}}) USING (text)
),
buckets AS (
    SELECT n_buckets, count(DISTINCT term) AS terms, sum(tf) AS occurrences
    FROM placed
    GROUP BY n_buckets, (term_hash % n_buckets + n_buckets) % n_buckets
)
SELECT n_buckets,
       coalesce(sum(terms), 0)::BIGINT AS n_terms,
       count(terms) AS used_buckets,
       count(*) FILTER (terms > 1) AS shared_buckets,
       coalesce(sum(terms) FILTER (terms > 1), 0)::BIGINT AS colliding_terms,
       coalesce(sum(occurrences) FILTER (terms > 1), 0)::BIGINT AS colliding_occurrences
FROM sizes LEFT JOIN buckets USING (n_buckets)
GROUP BY n_buckets
