WITH shaped AS (
    SELECT receipt_id, trim(purchase_date, ' ') AS text,
        CASE
            WHEN regexp_full_match(text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d') THEN 'standard'
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d') THEN 'short'
            WHEN regexp_full_match(text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d[+-]\d\d:\d\d')
                THEN 'offset'
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'iso'
            WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN 'date_only'
        END AS shape
    FROM receipts
), timed AS (
    SELECT *,
        CASE
            WHEN shape = 'iso' THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
            WHEN shape = 'date_only' THEN try_strptime(text, '%d/%m/%Y')
            WHEN shape IS NOT NULL THEN try_strptime(text[:19], '%d/%m/%Y %H:%M:%S')
        END AS purchased_at
    FROM shaped
)
SELECT receipt_id,
    CASE
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN purchased_at IS NULL THEN 'invalid'
        ELSE shape
    END AS date_form,
    purchased_at
FROM timed
