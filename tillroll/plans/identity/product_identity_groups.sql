-- uses: description_links
WITH RECURSIVE named (ds_item, group_name) USING KEY (ds_item) AS (
    SELECT DISTINCT ds_item, ds_item FROM purchases WHERE ds_item <> ''
    UNION ALL
    SELECT target, min(changed.group_name)
    FROM named AS changed
    JOIN description_links ON origin = changed.ds_item
    JOIN recurring.named AS known ON known.ds_item = target
    WHERE changed.group_name < known.group_name
    GROUP BY target
)
SELECT ds_item, group_name, count(*) OVER same AS group_size,
    (sum(n_lines) OVER same)::BIGINT AS group_lines
FROM named JOIN (SELECT ds_item, count(*) AS n_lines FROM purchases GROUP BY ALL) USING (ds_item)
WINDOW same AS (PARTITION BY group_name)
