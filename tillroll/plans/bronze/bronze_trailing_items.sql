-- uses: first_json_values
WITH lines AS (
    SELECT file_id, unnest(string_split(if(objects IS NULL, text, rest), E'\n')) AS line
    FROM first_json_values
), later AS (
    SELECT file_id, unnest(if(value LIKE '[%', json_extract(value, '$[*]'), [value])) AS receipt
    FROM (SELECT file_id, try_cast(trim(line) AS JSON) AS value FROM lines)
), items AS (
    SELECT file_id, receipt ->> 'store' AS store, receipt ->> 'purchase_date' AS purchase_date,
        unnest(json_extract(receipt, '$.purchase[*]')) AS item
    FROM later
)
SELECT file_id, item ->> 'Código' AS cd_item, item ->> 'Descrição' AS ds_item,
    try_cast(replace(item ->> 'Qtde', ',', '.') AS DOUBLE) AS qtde, item ->> 'Un' AS un,
    try_cast(replace(item ->> 'Vl Unit', ',', '.') AS DOUBLE) AS vl_unit,
    try_cast(replace(item ->> 'Vl Total', ',', '.') AS DOUBLE) AS vl_total, store,
    CASE WHEN regexp_full_match(purchase_date, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
        THEN try_strptime(purchase_date, '%d/%m/%Y %H:%M:%S') END AS purchased_at
FROM items
