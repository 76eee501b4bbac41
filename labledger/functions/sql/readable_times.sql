-- Every date text of the dump that can be read, with its time.
WITH texts AS (
    SELECT DISTINCT unnest([order_created_raw, accession_raw, collection_raw]) AS text
    FROM order_dump
), parts AS (
    SELECT text, try_cast(string_split_regex(text, '[-/ :]') AS INTEGER[]) || [0, 0, 0] AS p
    FROM texts
    WHERE regexp_full_match(text, '(\d\d?-\d\d?-|\d\d?/\d\d?/)\d{4}( \d\d?:\d\d(:\d\d)?)?')
)
SELECT text, try(make_timestamp(p[3], p[2], p[1], p[4], p[5], p[6])) AS ts
FROM parts
WHERE p[3] > 0 AND p[4] < 24 AND p[5] < 60 AND p[6] < 60
