-- Rows, distinct level tuples and conflicting (level 2, level 3) pairs per material key.
WITH rows AS (
    SELECT regexp_replace(trim(material_id), '^0+', '') AS material_key,
           nullif(trim(level_2), '') AS level_2,
           nullif(trim(level_3), '') AS level_3,
           nullif(trim(level_4), '') AS level_4,
           nullif(trim(level_5), '') AS level_5
    FROM material_class
)
SELECT material_key,
       count(*) AS rows,
       count(DISTINCT (coalesce(level_2, chr(0)), coalesce(level_3, chr(0)),
                       coalesce(level_4, chr(0)), coalesce(level_5, chr(0)))) AS tuples,
       count(DISTINCT (coalesce(level_2, chr(0)), coalesce(level_3, chr(0)))) > 1 AS conflict_2_3
FROM rows
GROUP BY material_key
