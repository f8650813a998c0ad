-- Market-wide kg per reported m3 by product family and year.
WITH rows AS (
    SELECT family,
           year(CASE WHEN regexp_full_match(month, '[0-9]{4}(0[1-9]|1[0-2])') THEN strptime(month, '%Y%m') END) AS year,
           CASE WHEN regexp_full_match(trim(volume_m3), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(volume_m3) AS DOUBLE) END AS m3,
           CASE WHEN regexp_full_match(trim(net_kg), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(net_kg) AS DOUBLE) END AS kg
    FROM customs_line
)
SELECT family, year, count(*) AS rows, sum(kg) AS kg, sum(m3) AS m3, round(sum(kg) / sum(m3), 2) AS density_kg_m3
FROM rows
WHERE kg IS NOT NULL AND m3 > 0 AND year IS NOT NULL AND family IS NOT NULL
GROUP BY family, year
