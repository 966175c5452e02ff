WITH numbers AS (
    SELECT row_id, slot, feature, value, coalesce(avg(value) OVER (PARTITION BY slot), 0) AS mean
    FROM (SELECT unnest(range(15)) AS slot, unnest({{numeric_feature_names}}) AS feature)
        LEFT JOIN {{numeric_card_values card_train}} USING (slot, feature)
), flag_slots AS (
    SELECT 14 + row_number() OVER (ORDER BY feature, value_index NULLS LAST) AS slot, *
    FROM (
        SELECT feature, feature_value, value_index FROM {{category_index}}
        UNION ALL SELECT unnest(['category', 'gender', 'state']), NULL, NULL
    )
), flags AS (
    SELECT slot, s.feature, s.feature_value,
        coalesce(c.feature_value = s.feature_value, false)::DOUBLE AS value
    FROM flag_slots s LEFT JOIN {{categorical_card_values card_train}} c USING (feature)
)
SELECT slot::INTEGER AS slot, feature, NULL::VARCHAR AS feature_value,
    count(row_id) - count(value) AS missing_rows, mean,
    coalesce(stddev_samp(coalesce(value, mean)), 0) AS deviation
FROM numbers GROUP BY slot, feature, mean
UNION ALL
SELECT slot::INTEGER, feature, feature_value, 0, avg(value), coalesce(stddev_samp(value), 0)
FROM flags GROUP BY slot, feature, feature_value
