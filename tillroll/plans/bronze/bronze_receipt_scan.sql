-- uses: first_json_values, file_receipts
SELECT file_id, store, receipt ->> 'cnpj' AS cnpj,
    receipt ->> 'store_state_code' AS store_state_code,
    receipt ->> 'store_address' AS store_address, purchase_date,
    receipt ->> 'access_key' AS access_key,
    [
        CASE WHEN json_type(item) = 'OBJECT' THEN {
            codigo: item ->> 'Código', descricao: item ->> 'Descrição', qtde: item ->> 'Qtde',
            un: item ->> 'Un', vl_unit: item ->> 'Vl Unit', vl_total: item ->> 'Vl Total'
        } END
        FOR item IN items
    ] AS purchase
FROM file_receipts
UNION ALL BY NAME
SELECT file_id FROM first_json_values WHERE objects IS NULL AND NOT is_blank
