-- Pairs of descriptions that occur with the same store and code.
WITH uses AS (
    SELECT DISTINCT ds_item, store, cd_item FROM purchases
    WHERE ds_item <> '' AND store <> '' AND cd_item <> ''
)
SELECT DISTINCT a.ds_item AS origin, b.ds_item AS target
FROM uses AS a JOIN uses AS b USING (store, cd_item)
WHERE a.ds_item <> b.ds_item
