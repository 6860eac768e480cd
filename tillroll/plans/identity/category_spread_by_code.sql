-- uses: description_links, keyword_matches
WITH RECURSIVE reached (ds_item, hops, priority) USING KEY (ds_item) AS (
    SELECT ds_item, 0, min(priority) FROM keyword_matches
    WHERE ds_item <> '' AND priority IS NOT NULL
    GROUP BY ds_item
    UNION ALL
    SELECT target, min(frontier.hops) + 1, min(frontier.priority)
    FROM reached AS frontier
    JOIN description_links ON origin = frontier.ds_item
    ANTI JOIN recurring.reached AS known ON known.ds_item = target
    GROUP BY target
)
SELECT ds_item, hops, priority, food_type
FROM (SELECT DISTINCT ds_item FROM purchases WHERE ds_item <> '')
LEFT JOIN reached USING (ds_item)
LEFT JOIN food_keywords USING (priority)
