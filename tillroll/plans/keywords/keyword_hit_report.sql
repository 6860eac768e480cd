-- uses: keyword_matches, classified_lines
SELECT priority, keyword, food_type,
    (SELECT coalesce(sum(n_lines), 0)::BIGINT FROM keyword_matches WHERE priority = own.priority)
        AS n_matched,
    (SELECT count(*) FROM classified_lines WHERE priority = own.priority) AS n_decided,
    (
        SELECT min(priority) FROM food_keywords
        WHERE priority < own.priority AND contains(lower(own.keyword), lower(keyword))
    ) AS hidden_by
FROM food_keywords AS own
