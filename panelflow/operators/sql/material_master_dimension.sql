-- One cleaned row per material with the attributes the reports reuse.
WITH modal AS (
    SELECT * FROM (
        SELECT regexp_replace(trim(material_id), '^0+', '') AS material_key,
               nullif(trim(level_2), '') AS level_2, nullif(trim(level_3), '') AS level_3,
               nullif(trim(level_4), '') AS level_4, nullif(trim(level_5), '') AS level_5,
               count(*) AS n
        FROM material_class GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY material_key
                               ORDER BY n DESC, level_2 NULLS FIRST, level_3 NULLS FIRST,
                                        level_4 NULLS FIRST, level_5 NULLS FIRST) = 1
), chars AS (
    SELECT material_id,
           list_filter(characteristics, lambda c: c.characteristic = 'RG_NIVELRG' AND c.class_type = '001') AS cs
    FROM material
), lvl6 AS (
    SELECT material_id,
           CASE WHEN len(cs) > 0 THEN coalesce(
               list_max(list_transform(list_filter(cs, lambda c: c.code = list_max(list_transform(cs, lambda x: x.code))),
                                       lambda c: c.code_text)),
               list_max(list_transform(cs, lambda x: x.code))) END AS level_6
    FROM chars
)
SELECT m.material_id, m.material_type, m.base_unit,
       list_max(list_transform(list_filter(m.texts, lambda t: t.language = 'S'), lambda t: t.text)) AS description,
       coalesce(CAST(m.volume AS DOUBLE) * CASE m.volume_unit WHEN 'CDM' THEN 0.001 WHEN 'CM3' THEN 0.000001
                                                          ELSE 1.0 END, 0.0) AS unit_m3,
       CAST(m.gross_weight AS DOUBLE) * CASE m.weight_unit WHEN 'KG' THEN 1.0 WHEN 'G' THEN 0.001
                                          WHEN 'TO' THEN 1000.0 WHEN 'TON' THEN 1000.0 END AS unit_gross_kg,
       CAST(m.net_weight AS DOUBLE) * CASE m.weight_unit WHEN 'KG' THEN 1.0 WHEN 'G' THEN 0.001
                                        WHEN 'TO' THEN 1000.0 WHEN 'TON' THEN 1000.0 END AS unit_net_kg,
       list_max(list_transform(list_filter(m.units, lambda u: u.unit = 'PAK'), lambda u: u.numerator)) AS pack_size,
       list_max(list_transform(list_filter(m.sales, lambda s: s.sales_org = 'CL11' AND s.channel = '84'),
                               lambda s: s.min_order_qty)) AS min_order_qty,
       list_filter(m.plants, lambda p: p.plant = 'TCDS')[1].stock_policy AS stock_policy,
       list_filter(m.plants, lambda p: p.plant = 'TCDS')[1].abc_class AS abc_class,
       c.level_2, c.level_3, c.level_4, c.level_5, l.level_6
FROM material m
LEFT JOIN modal c ON c.material_key = regexp_replace(trim(m.material_id), '^0+', '')
LEFT JOIN lvl6 l USING (material_id)
