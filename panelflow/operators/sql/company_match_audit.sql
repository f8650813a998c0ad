-- Matched customs rows per attribution, split by the rule that matched them.
WITH flagged AS (
    SELECT *,
           coalesce(starts_with(tax_id, '76512348'), false) AS by_tax_id,
           coalesce(contains(upper(party), 'VETALCO'), false) AS by_name,
           coalesce(contains(upper(brand), 'VETALCO'), false) OR coalesce(contains(upper(variety), 'VETALCO'), false) AS by_brand,
           trim(regexp_replace(tax_id, '\.0$', '')) AS tid
    FROM customs_line
)
SELECT CASE WHEN tid IN ('76512348') THEN 'RUT ' || tid
            WHEN tid IS NULL OR tid = '' THEN 'sin RUT, nombre/marca VETALCO'
            ELSE 'otro RUT ' || tid || ', nombre/marca VETALCO' END AS attribution,
       count(*) AS rows,
       count(*) FILTER (WHERE by_tax_id) AS by_tax_id,
       count(*) FILTER (WHERE by_name) AS by_name,
       count(*) FILTER (WHERE by_brand) AS by_brand
FROM flagged
WHERE by_tax_id OR by_name OR by_brand
GROUP BY 1
