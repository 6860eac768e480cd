WITH described AS (
    SELECT store, cd_item, regexp_full_match(cd_item, '[0-9]{13}') AS is_barcode,
        list_sort(list_distinct(
            regexp_extract_all(strip_accents(lower(ds_item)), '[\p{L}\p{N}]+'))) AS words
    FROM purchases
), own AS (
    SELECT DISTINCT store, cd_item, words FROM described
    WHERE NOT is_barcode AND store <> '' AND cd_item <> ''
), entries AS (
    SELECT cd_item AS barcode, words AS theirs, count(*) AS n FROM described
    WHERE is_barcode
    GROUP BY ALL
), scored AS (
    SELECT words, barcode, n, count(*) / (len(words) + len(theirs) - count(*)) AS similarity
    FROM (SELECT words, unnest(words) AS word FROM (SELECT DISTINCT words FROM own))
    JOIN (SELECT *, unnest(theirs) AS word FROM entries) USING (word)
    GROUP BY words, theirs, barcode, n
    HAVING similarity >= 0.7
)
SELECT store, cd_item, barcode, similarity
FROM own LEFT JOIN scored USING (words)
QUALIFY row_number()
    OVER (PARTITION BY store, cd_item ORDER BY similarity DESC NULLS LAST, n DESC, barcode) = 1
