-- Thickness in mm and width in inches from the first '<mm> MM X <width>' of each description.
WITH m AS (
    SELECT description,
           regexp_extract(upper(description), '([0-9]+(?:[.,][0-9]+)?)\s*MM\s*X\s*(?:([0-9]+)\s*[-\s]\s*([0-9]+)/([0-9]+)|([0-9]+)/([0-9]+)|([0-9]+))',
                          ['t', 'w', 'n', 'd', 'fn', 'fd', 'i']) AS g
    FROM customs_line
)
SELECT description,
       TRY_CAST(replace(nullif(g.t, ''), ',', '.') AS DOUBLE) AS thickness_mm,
       CASE WHEN nullif(g.w, '') IS NOT NULL THEN
                CASE WHEN TRY_CAST(g.d AS DOUBLE) <> 0 THEN TRY_CAST(g.w AS DOUBLE) + TRY_CAST(g.n AS DOUBLE) / TRY_CAST(g.d AS DOUBLE) END
            WHEN nullif(g.fn, '') IS NOT NULL THEN
                CASE WHEN TRY_CAST(g.fd AS DOUBLE) <> 0 THEN TRY_CAST(g.fn AS DOUBLE) / TRY_CAST(g.fd AS DOUBLE) END
            ELSE TRY_CAST(nullif(g.i, '') AS DOUBLE) END AS width_in
FROM m
