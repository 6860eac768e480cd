-- The first JSON value of each receipt file: its tokens up to where the brackets first balance.
WITH split AS (
    SELECT *, trim(ltrim(body, chr(65279)), E' \t\r\n') AS text,
        regexp_extract_all(text, '"(?:[^"\\]|\\.)*"|[\[\]{}"]|\s+|[^"\[\]{}\s]+') AS tokens
    FROM receipt_files
), depths AS (
    SELECT file_id, place,
        sum((token IN ('[', '{'))::INT - (token IN (']', '}'))::INT)
            OVER (PARTITION BY file_id ORDER BY place) AS depth
    FROM (
        SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split
    )
), heads AS (
    SELECT file_id, file_name, landed_at, text, array_to_string(tokens[:last], '') AS head
    FROM split
    LEFT JOIN (SELECT file_id, min(place) AS last FROM depths WHERE depth = 0 GROUP BY ALL)
        USING (file_id)
), parsed AS (
    SELECT *, (CASE WHEN json_valid(head) THEN head END)::JSON AS value FROM heads
), listed AS (
    SELECT *, CASE WHEN head LIKE '[%' THEN json_extract(value, '$[*]') ELSE [value] END AS elements
    FROM parsed
)
SELECT file_id, file_name, landed_at, text = '' AS is_blank, value IS NOT NULL AS is_json,
    head <> text AS has_more, text, text[length(head) + 1:] AS rest,
    CASE WHEN value IS NOT NULL
        AND len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
    THEN elements END AS objects
FROM listed
