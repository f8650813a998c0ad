-- The company's customs rows with coerced measures, attribution, period, prices and geometric m3.
WITH matched AS (
    SELECT * FROM customs_line
    WHERE coalesce(starts_with(tax_id, '76512348'), false)
       OR coalesce(contains(upper(party), 'VETALCO'), false)
       OR coalesce(contains(upper(brand), 'VETALCO'), false)
       OR coalesce(contains(upper(variety), 'VETALCO'), false)
), coerced AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(quantity) AS DOUBLE) END AS q,
           CASE WHEN regexp_full_match(trim(net_kg), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(net_kg) AS DOUBLE) END AS kg,
           CASE WHEN regexp_full_match(trim(volume_m3), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(volume_m3) AS DOUBLE) END AS m3,
           CASE WHEN regexp_full_match(trim(fob_usd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(fob_usd) AS DOUBLE) END AS fob,
           regexp_replace(tax_id, '\.0$', '') AS tid,
           CASE WHEN regexp_full_match(month, '[0-9]{4}(0[1-9]|1[0-2])') THEN CAST(strptime(month, '%Y%m') AS DATE) END AS period,
           coalesce(upper(trim(unit)) IN ('LF', 'PLF')
                    OR regexp_matches(upper(trim(unit)), 'P[IE]{2}L?\s*LIN|PIE LI'), false) AS lf,
           regexp_extract(upper(description), '([0-9]+(?:[.,][0-9]+)?)\s*MM\s*X\s*(?:([0-9]+)\s*[-\s]\s*([0-9]+)/([0-9]+)|([0-9]+)/([0-9]+)|([0-9]+))',
                          ['t', 'w', 'n', 'd', 'fn', 'fd', 'i']) AS g
    FROM matched
), geo AS (
    SELECT *,
           q * 0.3048 * TRY_CAST(replace(nullif(g.t, ''), ',', '.') AS DOUBLE) / 1000.0
           * CASE WHEN nullif(g.w, '') IS NOT NULL THEN
                      CASE WHEN TRY_CAST(g.d AS DOUBLE) <> 0 THEN TRY_CAST(g.w AS DOUBLE) + TRY_CAST(g.n AS DOUBLE) / TRY_CAST(g.d AS DOUBLE) END
                  WHEN nullif(g.fn, '') IS NOT NULL THEN
                      CASE WHEN TRY_CAST(g.fd AS DOUBLE) <> 0 THEN TRY_CAST(g.fn AS DOUBLE) / TRY_CAST(g.fd AS DOUBLE) END
                  ELSE TRY_CAST(nullif(g.i, '') AS DOUBLE) END
           * 0.0254 AS geo_m3
    FROM coerced
)
SELECT period, CAST(year(period) AS INTEGER) AS year, month, tid AS tax_id, tax_id AS tax_id_raw,
       CASE WHEN trim(tid) IN ('76512348') THEN 'RUT ' || trim(tid)
            WHEN tid IS NULL OR trim(tid) = '' THEN 'sin RUT, nombre/marca VETALCO'
            ELSE 'otro RUT ' || trim(tid) || ', nombre/marca VETALCO' END AS attribution,
       party, brand, destination, family, subfamily, tariff_code, description, q AS quantity, unit,
       kg AS net_kg, m3 AS volume_m3, fob AS fob_usd,
       CASE WHEN m3 <> 0 THEN fob / m3 END AS fob_per_m3,
       CASE WHEN kg <> 0 THEN fob / kg END AS fob_per_kg,
       transport_mode, customs_office, declaration_id,
       CASE WHEN lf AND geo_m3 > 0 THEN geo_m3 END AS geometric_m3
FROM geo
