-- The company's share of FOB and m3 per destination and year against all exporters, with its
-- FOB rank among them (the company's matched rows count as one exporter).
WITH rows AS (
    SELECT destination,
           year(CASE WHEN regexp_full_match(month, '[0-9]{4}(0[1-9]|1[0-2])') THEN strptime(month, '%Y%m') END) AS year,
           CASE WHEN coalesce(starts_with(tax_id, '76512348'), false)
                  OR coalesce(contains(upper(party), 'VETALCO'), false)
                  OR coalesce(contains(upper(brand), 'VETALCO'), false)
                  OR coalesce(contains(upper(variety), 'VETALCO'), false)
                THEN '__company__' ELSE regexp_replace(tax_id, '\.0$', '') END AS exporter,
           CASE WHEN regexp_full_match(trim(fob_usd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(fob_usd) AS DOUBLE) END AS fob,
           CASE WHEN regexp_full_match(trim(volume_m3), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(volume_m3) AS DOUBLE) END AS m3
    FROM customs_line
), per AS (
    SELECT destination, year, exporter, coalesce(sum(fob), 0) AS fob, coalesce(sum(m3), 0) AS m3
    FROM rows WHERE year IS NOT NULL AND destination IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, sum(fob) OVER w AS market_fob, sum(m3) OVER w AS market_m3, count(exporter) OVER w AS exporters,
           rank() OVER (PARTITION BY destination, year, exporter IS NULL ORDER BY fob DESC) AS fob_rank
    FROM per
    WINDOW w AS (PARTITION BY destination, year)
)
SELECT destination, CAST(year AS INTEGER) AS year, round(round(fob, 4), 0) AS company_fob_usd,
       round(round(market_fob, 4), 0) AS market_fob_usd,
       round(CASE WHEN market_fob <> 0 THEN fob / market_fob END, 4) AS fob_share,
       round(round(m3, 5), 1) AS company_m3,
       round(CASE WHEN market_m3 <> 0 THEN m3 / market_m3 END, 4) AS m3_share,
       CAST(fob_rank AS INTEGER) AS fob_rank, exporters
FROM ranked
WHERE exporter = '__company__'
