-- One row per receipt object in the files.
-- uses: first_json_values
SELECT *, receipt ->> 'store' AS store, receipt ->> 'purchase_date' AS purchase_date,
    CASE WHEN regexp_full_match(purchase_date, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
        THEN try_strptime(purchase_date, '%d/%m/%Y %H:%M:%S') END AS purchased_at,
    CASE WHEN json_type(receipt, '$.purchase') = 'ARRAY'
        THEN json_extract(receipt, '$.purchase[*]') END AS items
FROM (SELECT file_id, landed_at, unnest(objects) AS receipt FROM first_json_values)
