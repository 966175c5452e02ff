CASE WHEN regexp_full_match(
    @,
    '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
) THEN TRY_CAST(regexp_extract(@, '^.{19}(\.\d{1,6})?') AS TIMESTAMP) - to_minutes(coalesce(
    60 * TRY_CAST(regexp_extract(@, '([+-]\d\d):\d\d$', 1) AS INTEGER)
    + TRY_CAST(regexp_replace(regexp_extract(@, '[+-]\d\d:\d\d$'), '\d\d:', '') AS INTEGER),
    0
)) END
