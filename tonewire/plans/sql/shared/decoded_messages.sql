-- Every message with its fields and the reason, if any, why it is invalid. Its object is the
-- shortest prefix that ends in a brace and is valid JSON.
WITH pieces AS (
    SELECT *, string_split(try(decode(value)), '}') AS parts FROM news_topic
),
objects AS (
    SELECT * EXCLUDE (parts),
           list_filter(
               list_transform(range(1, len(parts)), lambda n: array_to_string(parts[:n], '}') || '}'),
               lambda prefix: json_valid(prefix))[1] AS object
    FROM pieces
),
fields AS (
    SELECT *,
           object ->> '$.headline' AS headline,
           CASE WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(object ->> '$.timestamp' AS BIGINT) END AS ingested_at,
           object ->> '$.source' AS source
    FROM objects
)
SELECT * EXCLUDE (object),
       CASE WHEN object IS NULL THEN 'not_object'
            WHEN coalesce(headline, '') = '' THEN 'no_headline'
            WHEN ingested_at IS NULL THEN 'bad_timestamp'
            WHEN length(source) > 50 THEN 'long_source' END AS reason
FROM fields
