SELECT label_type, rule_type, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY label_type) AS share_of_label,
    count(*) / sum(count(*)) OVER (PARTITION BY rule_type) AS share_of_rule
FROM (
    SELECT label_id, labels.food_type AS label_type,
        coalesce(arg_min(food_keywords.food_type, priority), 'Non-food') AS rule_type
    FROM item_labels AS labels
    LEFT JOIN food_keywords ON contains(lower(description), lower(keyword))
    WHERE labels.food_type IS NOT NULL
    GROUP BY 1, 2
)
GROUP BY label_type, rule_type
