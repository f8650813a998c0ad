-- Per year, the company's geometric volume against reported volume and implied density.
WITH detail AS (
    SELECT year(CASE WHEN regexp_full_match(month, '[0-9]{4}(0[1-9]|1[0-2])') THEN strptime(month, '%Y%m') END) AS year,
           CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(quantity) AS DOUBLE) END AS quantity,
           CASE WHEN regexp_full_match(trim(volume_m3), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(volume_m3) AS DOUBLE) END AS volume_m3,
           CASE WHEN regexp_full_match(trim(net_kg), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(net_kg) AS DOUBLE) END AS net_kg,
           coalesce(upper(trim(unit)) IN ('LF', 'PLF')
                    OR regexp_matches(upper(trim(unit)), 'P[IE]{2}L?\s*LIN|PIE LI'), false) AS lf,
           regexp_extract(upper(description), '([0-9]+(?:[.,][0-9]+)?)\s*MM\s*X\s*(?:([0-9]+)\s*[-\s]\s*([0-9]+)/([0-9]+)|([0-9]+)/([0-9]+)|([0-9]+))',
                          ['t', 'w', 'n', 'd', 'fn', 'fd', 'i']) AS g
    FROM customs_line
    WHERE coalesce(starts_with(tax_id, '76512348'), false)
       OR coalesce(contains(upper(party), 'VETALCO'), false)
       OR coalesce(contains(upper(brand), 'VETALCO'), false)
       OR coalesce(contains(upper(variety), 'VETALCO'), false)
), geo AS (
    SELECT year, volume_m3, net_kg, lf,
           quantity * 0.3048 * TRY_CAST(replace(nullif(g.t, ''), ',', '.') AS DOUBLE) / 1000.0
           * CASE WHEN nullif(g.w, '') IS NOT NULL THEN
                      CASE WHEN TRY_CAST(g.d AS DOUBLE) <> 0 THEN TRY_CAST(g.w AS DOUBLE) + TRY_CAST(g.n AS DOUBLE) / TRY_CAST(g.d AS DOUBLE) END
                  WHEN nullif(g.fn, '') IS NOT NULL THEN
                      CASE WHEN TRY_CAST(g.fd AS DOUBLE) <> 0 THEN TRY_CAST(g.fn AS DOUBLE) / TRY_CAST(g.fd AS DOUBLE) END
                  ELSE TRY_CAST(nullif(g.i, '') AS DOUBLE) END
           * 0.0254 AS m3
    FROM detail
), s AS (
    SELECT year, count(*) AS rows, coalesce(sum(volume_m3), 0) AS reported, sum(m3) AS geometric,
           coalesce(sum(net_kg), 0) AS kg
    FROM geo WHERE lf AND m3 > 0 AND year IS NOT NULL GROUP BY year
)
SELECT year, rows, round(round(reported, 6), 2) AS reported_m3, round(round(geometric, 6), 2) AS geometric_m3,
       round(round(kg / 1000.0, 6), 2) AS tonnes,
       round(CASE WHEN reported <> 0 THEN geometric / reported END, 2) AS geo_vs_reported,
       round(CASE WHEN geometric <> 0 THEN kg / geometric END, 2) AS density_kg_m3
FROM s
