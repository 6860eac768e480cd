-- uses: file_receipts
WITH objects AS (
    SELECT file_id, landed_at, 'receipt' AS level, receipt AS object FROM file_receipts
    UNION ALL
    SELECT file_id, landed_at, 'item', unnest(items) FROM file_receipts
), fields AS (
    SELECT *, json_type(object, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM objects)
)
SELECT level, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS n_values, count(DISTINCT file_id) AS n_files, min(landed_at) AS first_landed_at,
    CASE WHEN level = 'item'
        THEN field_name IN ('Código', 'Descrição', 'Qtde', 'Un', 'Vl Unit', 'Vl Total')
        ELSE field_name IN ('store', 'cnpj', 'store_state_code', 'store_address', 'purchase_date',
            'access_key', 'purchase')
    END AS in_schema
FROM fields
GROUP BY ALL
