SELECT c.category, coalesce(m.merchant_category, c.category) AS mapped,
    {{replaced_category c.category}} AS replaced, mapped <> replaced AS differs, row_count
FROM (
    SELECT lower(merchant_category) AS category, count(*) AS row_count
    FROM external_txns WHERE merchant_category IS NOT NULL GROUP BY ALL
) c LEFT JOIN category_map m ON m.category = c.category
