-- uses: delivery_lines
SELECT receipt_id, line_no, amounts[1] AS qtde, amounts[2] AS vl_unit, amounts[3] AS vl_total
FROM (
    SELECT receipt_id, line_no,
        [regexp_replace(replace(x, ' ', ''), '^R\$', '')
            FOR x IN [item.qtde, item.vl_unit, item.vl_total]] AS bare,
        [if(contains(x, ','), replace(replace(x, '.', ''), ',', '.'), x) FOR x IN bare] AS dotted,
        [if(regexp_full_match(x, '[+-]?[0-9]{1,14}(\.[0-9]{1,4})?'), x, NULL)::DECIMAL(18, 4)
            FOR x IN dotted] AS amounts
    FROM delivery_lines
)
