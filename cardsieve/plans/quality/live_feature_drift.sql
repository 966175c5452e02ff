WITH messages AS {{stream_parse_flat_messages}},
live AS (
    SELECT received_at::DATE AS received_date, feature, count(*) AS live_rows,
        count(*) - count(value) AS live_missing, avg(value) AS live_mean
    FROM {{numeric_card_values messages}} GROUP BY received_date, feature
), trained AS (
    SELECT feature, avg(value) AS train_mean, stddev_samp(value) AS train_deviation
    FROM {{numeric_card_values card_train}} GROUP BY feature
)
SELECT *, (live_mean - train_mean) / nullif(train_deviation, 0) AS shift
FROM live LEFT JOIN trained USING (feature)
