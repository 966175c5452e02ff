-- The payment features of a card table.
WITH inputs AS (
    SELECT row_id AS id, amt AS amount, {{card_time trans_date_trans_time}} AS moment, lat,
        long AS lon, coalesce(m.merchant_category, lower(c.category)) AS category,
        coalesce(is_fraud, 0) AS label
    FROM @ c LEFT JOIN category_map m ON m.category = lower(c.category)
)
SELECT id AS row_id, * EXCLUDE (id) FROM {{eight_features inputs}}
