-- A score as displayed: its decimal digits rounded to four places.
round(TRY_CAST({{not_nan @}}::VARCHAR AS DECIMAL(38, 24)), 4)::VARCHAR::DOUBLE
