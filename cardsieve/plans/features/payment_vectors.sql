WITH inputs AS (
    SELECT transaction_id AS id, amount, {{iso_time "timestamp"}} AS moment, location.lat,
        location.lon, merchant_category AS category, is_fraud AS label
    FROM payment_history
    WHERE moment IS NOT NULL AND isfinite(amount) AND isfinite(location.lat)
        AND isfinite(location.lon)
), payments AS MATERIALIZED {{eight_features inputs}},
vocabulary AS (
    SELECT list(merchant_category ORDER BY uses DESC, merchant_category) AS categories
    FROM (SELECT merchant_category, count(*) AS uses FROM payments GROUP BY merchant_category)
), vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS payment, id, label,
        [amount, hour_of_day, is_night_int, geo_risk_score, lat, lon]
        || list_transform(categories, lambda value: (value = merchant_category)::DOUBLE)
        || [(dense_rank() OVER (ORDER BY amount_bucket) - 1)::DOUBLE] AS raw
    FROM (SELECT *, (SELECT categories FROM vocabulary) AS categories FROM payments)
), cells AS (
    SELECT *, stddev_samp(value) OVER (PARTITION BY slot) AS deviation
    FROM (SELECT payment, id, label, unnest(raw) AS value, unnest(range(len(raw))) AS slot
        FROM vectors)
)
SELECT id AS transaction_id, label,
    list(CASE WHEN deviation > 0 THEN value / deviation ELSE 0 END ORDER BY slot) AS features
FROM cells
GROUP BY payment, id, label
