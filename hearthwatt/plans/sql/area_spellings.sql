WITH areas AS (
    SELECT area, count(*) AS readings FROM electricity WHERE area IS NOT NULL GROUP BY 1
)
SELECT area, readings,
       first(area) OVER (same_name ORDER BY readings DESC, area) AS usual_area,
       count(*) OVER same_name AS spellings
FROM areas
WINDOW same_name AS (PARTITION BY nfc_normalize(lower(trim(area, ' '))))
QUALIFY spellings > 1
