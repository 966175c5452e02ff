WITH inputs AS (
    SELECT row_id AS id, {{decimal_number transaction_amount}} AS amount,
        {{iso_time "timestamp"}} AS moment, {{decimal_number merch_lat}} AS lat,
        {{decimal_number merch_long}} AS lon, {{replaced_category merchant_category}} AS category,
        coalesce(TRY_CAST(trunc({{decimal_number "class"}}) AS INTEGER), 0) AS label
    FROM external_txns
)
SELECT id AS row_id, * EXCLUDE (id, label), label AS target_label FROM {{eight_features inputs}}
