CASE WHEN @ < 100 THEN 'Low' WHEN @ < 500 THEN 'Medium' WHEN @ < 2000 THEN 'High'
    WHEN @ IS NOT NULL THEN 'Very High' END
