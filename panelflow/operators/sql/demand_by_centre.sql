-- Per material and supplying centre: open m3 of the lines that centre serves.
WITH scoped AS (
    SELECT * FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11'
      AND created >= DATE '2026-01-01' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), deadlines AS (
    SELECT order_id, partners,
           CASE WHEN coalesce(len(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'RE'
                                                   AND p.customer_id IN ('0001000000'))) > 0, false)
                 AND date_diff('day', created,
                               CASE WHEN guarantee_date IN (DATE '0001-01-01', DATE '9999-12-31') THEN NULL
                                    WHEN year(guarantee_date) = 2027 THEN CAST(guarantee_date - INTERVAL 1 YEAR AS DATE)
                                    ELSE guarantee_date END) BETWEEN 0 AND 360
                THEN CASE WHEN year(guarantee_date) = 2027 THEN CAST(guarantee_date - INTERVAL 1 YEAR AS DATE)
                          ELSE guarantee_date END
                ELSE created + 60 END AS valid_until
    FROM scoped
), shipped AS (
    SELECT e.order_id, e.line_no,
           max(CASE WHEN d.goods_issue <> DATE '0001-01-01' THEN d.goods_issue END) AS gi
    FROM doc_flow e JOIN delivery d ON d.delivery_id = e.target_id
    WHERE e.target_type = 'J'
    GROUP BY e.order_id, e.line_no
), dims AS (
    SELECT material_id, units,
           coalesce(CAST(volume AS DOUBLE) * CASE volume_unit WHEN 'CDM' THEN 0.001
                                                              WHEN 'CM3' THEN 0.000001
                                                              ELSE 1.0 END, 0.0) AS unit_m3
    FROM material
), lines AS (
    SELECT i.order_id, i.line_no, i.material_id,
           k.valid_until >= DATE '2026-06-15' AND s.gi IS NULL AS is_open,
           CAST(i.quantity AS DOUBLE) * coalesce(
               list_max(list_transform(list_filter(m.units, lambda u: u.unit = i.sales_unit),
                        lambda u: CASE WHEN u.denominator <> 0
                                       THEN CAST(u.numerator AS DOUBLE) / CAST(u.denominator AS DOUBLE) END)),
               1.0) AS base_quantity,
           coalesce(m.unit_m3, 0.0) AS unit_m3
    FROM order_item i
    JOIN deadlines k USING (order_id)
    LEFT JOIN dims m USING (material_id)
    LEFT JOIN shipped s USING (order_id, line_no)
)
, centres AS (
    SELECT s.order_id,
           CASE WHEN c.region IN ('13', 'SA', '05', '06', '18') THEN 'TCDS'
                WHEN c.region IN ('03', '04', '01', '02', '15', '17', '07', '08', '19', '20', '21',
                                  '09', '10', '14', '22', '23', '11', '12', '16', '24') THEN 'TCDC_TCD4' END AS centre
    FROM (SELECT order_id, unnest(list_transform(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'WE'),
                                                 lambda p: p.customer_id)) AS ship_to FROM deadlines) s
    LEFT JOIN customer_master c ON c.customer_id = s.ship_to
)
SELECT l.material_id, c.centre, round(sum(l.base_quantity * l.unit_m3), 3) AS open_m3
FROM lines l JOIN centres c USING (order_id)
WHERE l.is_open AND c.centre IS NOT NULL
GROUP BY l.material_id, c.centre
