-- Per in-scope line: base quantity, m3 and weights by the lenient unit rules.
WITH lines AS (
    SELECT i.* FROM order_item i JOIN order_header h USING (order_id)
    WHERE h.order_type = 'ZPN' AND h.sales_org = 'CL11'
      AND h.created >= DATE '2026-01-01' AND h.created < DATE '2026-06-15'
      AND (h.guarantee_date IS NULL OR h.guarantee_date <> h.created)
), measured AS (
    SELECT l.order_id, l.line_no,
           CAST(l.quantity AS DOUBLE) * coalesce(
               list_max(list_transform(list_filter(m.units, lambda u: u.unit = l.sales_unit),
                        lambda u: CASE WHEN u.denominator <> 0
                                       THEN CAST(u.numerator AS DOUBLE) / CAST(u.denominator AS DOUBLE) END)),
               1.0) AS base_quantity,
           coalesce(CAST(m.volume AS DOUBLE) * CASE m.volume_unit WHEN 'CDM' THEN 0.001
                                                                  WHEN 'CM3' THEN 0.000001
                                                                  ELSE 1.0 END, 0.0) AS unit_m3,
           CASE m.weight_unit WHEN 'KG' THEN 1.0 WHEN 'G' THEN 0.001 WHEN 'TO' THEN 1000.0
                              WHEN 'TON' THEN 1000.0 END AS kg_factor,
           m.gross_weight, m.net_weight
    FROM lines l LEFT JOIN material m USING (material_id)
)
SELECT order_id, line_no, base_quantity,
       round(base_quantity * unit_m3, 3) AS line_m3,
       round(base_quantity * CAST(gross_weight AS DOUBLE) * kg_factor, 3) AS gross_kg,
       round(base_quantity * CAST(net_weight AS DOUBLE) * kg_factor, 3) AS net_kg
FROM measured
