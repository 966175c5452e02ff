WITH messages AS {{stream_parse_flat_messages}}
SELECT feature, feature_value, count(*) AS message_count, min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM {{categorical_card_values messages}}
    ANTI JOIN {{categorical_card_values card_train}} USING (feature, feature_value)
GROUP BY feature, feature_value
