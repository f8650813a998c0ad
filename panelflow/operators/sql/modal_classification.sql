-- Most frequent whole tuple of levels 2 to 5 per stripped material key; ties to the smallest
-- tuple, NULLs first.
WITH rows AS (
    SELECT regexp_replace(trim(material_id), '^0+', '') AS material_key,
           nullif(trim(level_2), '') AS level_2,
           nullif(trim(level_3), '') AS level_3,
           nullif(trim(level_4), '') AS level_4,
           nullif(trim(level_5), '') AS level_5
    FROM material_class
), counted AS (
    SELECT material_key, level_2, level_3, level_4, level_5, count(*) AS rows_for_tuple
    FROM rows
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY material_key
        ORDER BY rows_for_tuple DESC, level_2 NULLS FIRST, level_3 NULLS FIRST,
                 level_4 NULLS FIRST, level_5 NULLS FIRST) AS rn
    FROM counted
)
SELECT material_key, level_2, level_3, level_4, level_5, rows_for_tuple
FROM ranked
WHERE rn = 1
