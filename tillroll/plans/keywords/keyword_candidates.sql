-- uses: keyword_matches
SELECT word, row_number() OVER (ORDER BY sum(n_lines) DESC, word)::INT AS place,
    sum(n_lines)::BIGINT AS n_lines, count(*) AS n_descriptions
FROM (
    SELECT n_lines, unnest(list_distinct(regexp_extract_all(lower(ds_item), '\pL{3,}'))) AS word
    FROM keyword_matches
    WHERE priority IS NULL
)
GROUP BY word
QUALIFY place <= 200
