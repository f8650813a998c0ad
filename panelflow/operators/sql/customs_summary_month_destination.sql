-- The company's customs rows summarised by month, destination.
WITH detail AS (
    SELECT destination, month,
           year(CASE WHEN regexp_full_match(month, '[0-9]{4}(0[1-9]|1[0-2])') THEN strptime(month, '%Y%m') END) AS year,
           CASE WHEN regexp_full_match(trim(volume_m3), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(volume_m3) AS DOUBLE) END AS volume_m3,
           CASE WHEN regexp_full_match(trim(net_kg), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(net_kg) AS DOUBLE) END AS net_kg,
           CASE WHEN regexp_full_match(trim(fob_usd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(fob_usd) AS DOUBLE) END AS fob_usd
    FROM customs_line
    WHERE coalesce(starts_with(tax_id, '76512348'), false)
       OR coalesce(contains(upper(party), 'VETALCO'), false)
       OR coalesce(contains(upper(brand), 'VETALCO'), false)
       OR coalesce(contains(upper(variety), 'VETALCO'), false)
), s AS (
    SELECT month, destination, count(*) AS rows,
           coalesce(sum(volume_m3), 0) AS m3, coalesce(sum(net_kg), 0) AS kg,
           coalesce(sum(fob_usd), 0) AS fob,
           coalesce(sum(fob_usd) FILTER (WHERE volume_m3 IS NOT NULL), 0) AS fob_m3
    FROM detail
    WHERE month IS NOT NULL AND destination IS NOT NULL
    GROUP BY month, destination
)
SELECT month, destination, rows, round(round(m3, 5), 1) AS m3, round(round(kg / 1000.0, 5), 1) AS tonnes, round(round(fob, 4), 0) AS fob_usd,
       round(CASE WHEN m3 <> 0 THEN fob_m3 / m3 END, 1) AS fob_per_m3,
       round(CASE WHEN kg <> 0 THEN fob / kg END, 3) AS fob_per_kg
FROM s
