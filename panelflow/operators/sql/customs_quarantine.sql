-- Customs rows with an unreadable measure or month code, with the reasons.
WITH flagged AS (
    SELECT declaration_id, month, tax_id, quantity, net_kg, volume_m3, fob_usd,
           concat_ws(',',
               CASE WHEN month IS NOT NULL AND NOT regexp_full_match(month, '[0-9]{4}(0[1-9]|1[0-2])') THEN 'month' END,
               CASE WHEN quantity IS NOT NULL AND NOT regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'quantity' END,
               CASE WHEN net_kg IS NOT NULL AND NOT regexp_full_match(trim(net_kg), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'net_kg' END,
               CASE WHEN volume_m3 IS NOT NULL AND NOT regexp_full_match(trim(volume_m3), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'volume_m3' END,
               CASE WHEN fob_usd IS NOT NULL AND NOT regexp_full_match(trim(fob_usd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'fob_usd' END
           ) AS reasons
    FROM customs_line
)
SELECT * FROM flagged WHERE reasons <> ''
