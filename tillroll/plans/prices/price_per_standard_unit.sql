-- uses: silver_lines
WITH marked AS (
    SELECT ds_item, vl_unit, unit = 'KG' AS is_weighed,
        regexp_extract(
            ' ' || upper(ds_item) || ' ', '(?s).* ([0-9]+(?:[.,][0-9]+)?) ?(KG|G|ML|L) ',
            ['number', 'unit']
        ) AS mark
    FROM silver_lines
    WHERE ds_item IS NOT NULL AND is_priced
), sized AS (
    SELECT *, if(is_weighed OR mark.unit LIKE '%G', 'kg', 'l') AS base_unit,
        if(is_weighed, 1, try_cast(replace(mark.number, ',', '.') AS DOUBLE)
            / if(mark.unit IN ('G', 'ML'), 1000, 1)) AS size
    FROM marked
)
SELECT ds_item, base_unit, count(*) AS n_lines, min(vl_unit / size) AS min_price,
    avg(vl_unit / size) AS mean_price
FROM sized
WHERE size > 0
GROUP BY ALL
