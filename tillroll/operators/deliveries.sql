-- The receipts with their purchase time, bare fiscal key, tax digits and number of lines.
SELECT *,
    CASE WHEN regexp_full_match(purchase_date, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
        THEN try_strptime(purchase_date, '%d/%m/%Y %H:%M:%S') END AS purchased_at,
    nullif(replace(access_key, ' ', ''), '') AS fiscal_key,
    regexp_replace(cnpj, '[^0-9]', '', 'g') AS tax_digits,
    coalesce(len(purchase), 0) AS n_lines
FROM receipts
