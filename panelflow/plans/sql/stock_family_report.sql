-- Sellable logistics stock of material type Z903, one row per material.
WITH universe AS (
    SELECT material_type, material_id, base_unit,
           list_max(list_transform(list_filter(texts, lambda t: t.language = 'S'), lambda t: t.text)) AS description,
           list_filter(plants, lambda p: p.plant = 'TCDS')[1].stock_policy AS stock_policy,
           list_max(list_transform(list_filter(sales, lambda s: s.sales_org = 'CL11' AND s.channel = '84'),
                                   lambda s: s.min_order_qty)) AS min_order_qty,
           regexp_replace(trim(material_id), '^0+', '') AS material_key
    FROM material WHERE material_type = 'Z903'
), rows AS (
    SELECT regexp_replace(trim(material_id), '^0+', '') AS material_key,
           nullif(trim(level_2), '') AS level_2, nullif(trim(level_3), '') AS level_3,
           nullif(trim(level_4), '') AS level_4, nullif(trim(level_5), '') AS level_5
    FROM material_class
), counted AS (
    SELECT material_key, level_2, level_3, level_4, level_5, count(*) AS n FROM rows GROUP BY ALL
), modal AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY material_key
                               ORDER BY n DESC, level_2 NULLS FIRST, level_3 NULLS FIRST,
                                        level_4 NULLS FIRST, level_5 NULLS FIRST) = 1
), units AS (
    SELECT material_id,
        coalesce(sum(CASE WHEN plant = 'TCDS' AND location NOT IN ('V111', 'V112') THEN quantity END), 0) AS tcds,
        coalesce(sum(CASE WHEN (plant = 'TCDC' AND location NOT IN ('V111', 'V112'))
                            OR (plant = 'TCP7' AND location IN ('V001', 'V004')) THEN quantity END), 0) AS tcdc,
        coalesce(sum(CASE WHEN plant = 'TCD4' AND location NOT IN ('V111', 'V112') THEN quantity END), 0) AS tcd4
    FROM stock GROUP BY material_id
), joined AS (
    SELECT u.*, m.level_2, m.level_3, m.level_4, m.level_5,
           CAST(coalesce(s.tcds, 0) AS DECIMAL(18, 3)) AS tcds_units,
           CAST(coalesce(s.tcdc, 0) AS DECIMAL(18, 3)) AS tcdc_units,
           CAST(coalesce(s.tcd4, 0) AS DECIMAL(18, 3)) AS tcd4_units
    FROM universe u
    LEFT JOIN modal m USING (material_key)
    LEFT JOIN units s USING (material_id)
)
SELECT material_type, level_2, level_3, level_4, level_5, material_id, description, base_unit,
       stock_policy, min_order_qty, tcds_units, tcdc_units, tcd4_units,
       CAST(tcds_units + tcdc_units + tcd4_units AS DECIMAL(18, 3)) AS logistics_units
FROM joined
WHERE (trim(stock_policy) IS NULL OR trim(stock_policy) <> 'D')
  AND (tcds_units + tcdc_units + tcd4_units > 0 OR coalesce(trim(stock_policy) IN ('P', 'S'), false))
ORDER BY level_2 NULLS FIRST, level_3 NULLS FIRST, level_4 NULLS FIRST, level_5 NULLS FIRST, material_id
