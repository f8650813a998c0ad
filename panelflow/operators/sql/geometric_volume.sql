-- Bounding-box m3 of linear-feet rows from quantity and the measures in the description.
WITH m AS (
    SELECT unit,
           CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(trim(quantity) AS DOUBLE) END AS quantity,
           coalesce(upper(trim(unit)) IN ('LF', 'PLF')
                    OR regexp_matches(upper(trim(unit)), 'P[IE]{2}L?\s*LIN|PIE LI'), false) AS is_linear_feet,
           regexp_extract(upper(description), '([0-9]+(?:[.,][0-9]+)?)\s*MM\s*X\s*(?:([0-9]+)\s*[-\s]\s*([0-9]+)/([0-9]+)|([0-9]+)/([0-9]+)|([0-9]+))',
                          ['t', 'w', 'n', 'd', 'fn', 'fd', 'i']) AS g
    FROM customs_line
), v AS (
    SELECT unit, quantity, is_linear_feet,
           quantity * 0.3048 * TRY_CAST(replace(nullif(g.t, ''), ',', '.') AS DOUBLE) / 1000.0
           * CASE WHEN nullif(g.w, '') IS NOT NULL THEN
                      CASE WHEN TRY_CAST(g.d AS DOUBLE) <> 0 THEN TRY_CAST(g.w AS DOUBLE) + TRY_CAST(g.n AS DOUBLE) / TRY_CAST(g.d AS DOUBLE) END
                  WHEN nullif(g.fn, '') IS NOT NULL THEN
                      CASE WHEN TRY_CAST(g.fd AS DOUBLE) <> 0 THEN TRY_CAST(g.fn AS DOUBLE) / TRY_CAST(g.fd AS DOUBLE) END
                  ELSE TRY_CAST(nullif(g.i, '') AS DOUBLE) END
           * 0.0254 AS m3
    FROM m
)
SELECT unit, quantity, is_linear_feet, CASE WHEN is_linear_feet AND m3 > 0 THEN m3 END AS geometric_m3
FROM v
