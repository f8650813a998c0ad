-- Ten largest exporters by FOB per destination and year; ties to the smaller tax id.
WITH rows AS (
    SELECT destination, regexp_replace(tax_id, '\.0$', '') AS tax_id,
           year(CASE WHEN regexp_full_match(month, '[0-9]{4}(0[1-9]|1[0-2])') THEN strptime(month, '%Y%m') END) AS year,
           CASE WHEN regexp_full_match(trim(fob_usd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(fob_usd) AS DOUBLE) END AS fob,
           CASE WHEN regexp_full_match(trim(net_kg), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(net_kg) AS DOUBLE) END AS kg
    FROM customs_line
), per AS (
    SELECT destination, year, tax_id, sum(fob) AS fob_usd, sum(kg) AS net_kg
    FROM rows
    WHERE tax_id IS NOT NULL AND trim(tax_id) <> '' AND year IS NOT NULL AND destination IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY destination, year ORDER BY fob_usd DESC NULLS LAST, tax_id) AS rank
    FROM per
)
SELECT destination, year, CAST(rank AS INTEGER) AS rank, tax_id, fob_usd, net_kg FROM ranked WHERE rank <= 10
