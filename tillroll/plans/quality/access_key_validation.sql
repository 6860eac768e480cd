-- uses: deliveries
SELECT receipt_id, fiscal_key AS access_key,
    CASE
        WHEN fiscal_key IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(fiscal_key, '[0-9]{44}') THEN 'bad_format'
        WHEN fiscal_key[44] <> if(remainder < 2, 0, 11 - remainder)::TEXT THEN 'bad_check_digit'
        WHEN length(tax_digits) = 14 AND tax_digits <> fiscal_key[7:20] THEN 'cnpj_mismatch'
        ELSE 'ok'
    END AS status
FROM (
    SELECT *,
        list_sum([try_cast(fiscal_key[43 - i] AS INT) * (2 + i % 8) FOR i IN range(43)]) % 11
            AS remainder
    FROM deliveries
)
