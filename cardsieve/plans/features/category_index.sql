SELECT feature, feature_value, count(*) AS row_count,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, feature_value) - 1)::INTEGER
        AS value_index,
    (count(*) OVER (PARTITION BY feature))::INTEGER AS unseen_index
FROM {{categorical_card_values card_train}}
GROUP BY feature, feature_value
