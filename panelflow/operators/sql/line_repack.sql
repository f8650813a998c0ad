-- Per in-scope line: whether the quantity breaks the pack, quantity type, packs and pieces.
WITH scoped AS (
    SELECT i.*, h.channel FROM order_item i JOIN order_header h USING (order_id)
    WHERE h.order_type = 'ZPN' AND h.sales_org = 'CL11'
      AND h.created >= DATE '2026-01-01' AND h.created < DATE '2026-06-15'
      AND (h.guarantee_date IS NULL OR h.guarantee_date <> h.created)
), modal AS (
    SELECT material_key, level_2, level_3 FROM (
        SELECT regexp_replace(trim(material_id), '^0+', '') AS material_key,
               nullif(trim(level_2), '') AS level_2, nullif(trim(level_3), '') AS level_3,
               nullif(trim(level_4), '') AS level_4, nullif(trim(level_5), '') AS level_5,
               count(*) AS n
        FROM material_class GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY material_key
                               ORDER BY n DESC, level_2 NULLS FIRST, level_3 NULLS FIRST,
                                        level_4 NULLS FIRST, level_5 NULLS FIRST) = 1
), packs AS (
    SELECT material_id, regexp_replace(trim(material_id), '^0+', '') AS material_key,
           list_max(list_transform(list_filter(units, lambda u: u.unit = 'PAK'), lambda u: u.numerator)) AS pack
    FROM material
), lines AS (
    SELECT s.order_id, s.line_no, s.quantity, p.pack,
           coalesce(upper(trim(m.level_2)) IN ('AGLOMERADO', 'MDF')
                    AND upper(trim(m.level_3)) IN ('RECUBIERTO', 'DESNUDO')
                    AND s.sales_unit = 'ST' AND p.pack > 0 AND s.quantity > 0
                    AND coalesce(s.channel, '') NOT IN ('15', '19'), false) AS in_scope,
           CASE WHEN p.pack <> 0 THEN s.quantity % p.pack END AS remainder
    FROM scoped s
    LEFT JOIN packs p USING (material_id)
    LEFT JOIN modal m ON m.material_key = p.material_key
), flagged AS (
    SELECT *, in_scope AND coalesce(remainder <> 0, false) AS needs FROM lines
)
SELECT order_id, line_no, in_scope,
       CASE WHEN in_scope THEN CASE WHEN needs THEN 'S' ELSE 'N' END END AS repack_flag,
       CASE WHEN needs THEN 1 ELSE 0 END AS repack_num,
       CASE WHEN in_scope THEN CASE WHEN remainder = 0 THEN 'Múltiplo exacto'
                                    WHEN quantity < pack THEN 'Menor a 1 paquete'
                                    ELSE 'Paquetes + sueltas' END END AS quantity_type,
       CASE WHEN needs THEN CAST(floor(quantity / pack) AS BIGINT) END AS full_packs,
       CASE WHEN needs THEN CAST(remainder AS DECIMAL(18, 3)) END AS loose_pieces
FROM flagged
