-- The payment features of a relation with id, amount, moment, lat, lon, category and label.
SELECT id, amount, hour_of_day, (hour_of_day >= 22 OR hour_of_day <= 5)::INTEGER AS is_night_int,
    {{geo_risk lat}} AS geo_risk_score, lat, lon, merchant_category,
    {{amount_bucket amount}} AS amount_bucket, label
FROM (
    SELECT id, coalesce({{finite amount}}, 0) AS amount,
        coalesce(hour(moment), 12)::INTEGER AS hour_of_day,
        coalesce({{finite lat}}, 0) AS lat, coalesce({{finite lon}}, 0) AS lon,
        coalesce(category, 'retail') AS merchant_category, label::INTEGER AS label
    FROM @
)
