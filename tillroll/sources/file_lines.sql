-- One row per item in the files, with its amounts as printed and as numbers, and its class.
-- uses: file_receipts
WITH printed AS (
    SELECT file_id, store, purchased_at, item ->> 'Código' AS cd_item,
        item ->> 'Descrição' AS ds_item, item ->> 'Un' AS un, item ->> 'Qtde' AS qtde_text,
        item ->> 'Vl Unit' AS vl_unit_text, item ->> 'Vl Total' AS vl_total_text
    FROM (SELECT file_id, store, purchased_at, unnest(items) AS item FROM file_receipts)
), classes AS (
    SELECT ds_item, arg_min(is_food, priority) AS flag, arg_min(food_type, priority) AS type
    FROM (SELECT DISTINCT ds_item FROM printed)
    JOIN food_keywords ON contains(lower(ds_item), lower(keyword))
    GROUP BY ALL
)
SELECT printed.*, coalesce(flag, 'No') AS is_food, coalesce(type, 'Non-food') AS food_type,
    try_cast(replace(qtde_text, ',', '.') AS DOUBLE) AS qtde,
    try_cast(replace(vl_unit_text, ',', '.') AS DOUBLE) AS vl_unit,
    try_cast(replace(vl_total_text, ',', '.') AS DOUBLE) AS vl_total
FROM printed LEFT JOIN classes USING (ds_item)
