-- Per in-scope order and ship-to: order volume and weight against the truck's capacity.
WITH scoped AS (
    SELECT * FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11'
      AND created >= DATE '2026-01-01' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), measured AS (
    SELECT i.order_id,
           CAST(i.quantity AS DOUBLE) * coalesce(
               list_max(list_transform(list_filter(m.units, lambda u: u.unit = i.sales_unit),
                        lambda u: CASE WHEN u.denominator <> 0
                                       THEN CAST(u.numerator AS DOUBLE) / CAST(u.denominator AS DOUBLE) END)),
               1.0) AS q,
           coalesce(CAST(m.volume AS DOUBLE) * CASE m.volume_unit WHEN 'CDM' THEN 0.001
                                                                  WHEN 'CM3' THEN 0.000001
                                                                  ELSE 1.0 END, 0.0) AS um3,
           CAST(m.gross_weight AS DOUBLE) * CASE m.weight_unit WHEN 'KG' THEN 1.0 WHEN 'G' THEN 0.001
                                          WHEN 'TO' THEN 1000.0 WHEN 'TON' THEN 1000.0 END AS ukg
    FROM order_item i JOIN scoped USING (order_id) LEFT JOIN material m USING (material_id)
), load AS (
    SELECT order_id, round(sum(coalesce(round(q * um3, 3), 0)), 3) AS order_m3,
           round(sum(coalesce(round(q * ukg, 3), 0)), 3) AS order_kg
    FROM measured GROUP BY order_id
), ship AS (
    SELECT order_id,
           list_transform(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'WE'),
                          lambda p: p.customer_id) AS ids
    FROM scoped
), exploded AS (
    SELECT order_id, unnest(ids) AS ship_to FROM ship WHERE len(ids) > 0
    UNION ALL
    SELECT order_id, NULL FROM ship WHERE len(ids) = 0
), routed AS (
    SELECT e.order_id, e.ship_to,
           CASE WHEN c.region IN ('13', 'SA', '05', '06', '18') THEN 17
                WHEN c.region IN ('03', '04', '01', '02', '15', '17', '07', '08', '19', '20', '21',
                                  '09', '10', '14', '22', '23', '11', '12', '16', '24') THEN 44 END AS max_m3,
           CASE WHEN c.region IN ('13', 'SA', '05', '06', '18') THEN 16000
                WHEN c.region IN ('03', '04', '01', '02', '15', '17', '07', '08', '19', '20', '21',
                                  '09', '10', '14', '22', '23', '11', '12', '16', '24') THEN 28000 END AS max_kg
    FROM exploded e LEFT JOIN customer_master c ON c.customer_id = e.ship_to
)
SELECT r.order_id, r.ship_to, l.order_m3, l.order_kg, r.max_m3, r.max_kg,
       round(l.order_m3 / r.max_m3, 4) AS m3_utilisation,
       round(l.order_kg / r.max_kg, 4) AS kg_utilisation
FROM routed r JOIN load l USING (order_id)
