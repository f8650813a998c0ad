-- Per material in stock or open demand: logistics stock against open demand.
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
, stock_m3 AS (
    SELECT s.material_id,
        round(round(CAST(coalesce(sum(CASE WHEN plant = 'TCDS' AND location NOT IN ('V111', 'V112') THEN quantity END), 0) AS DOUBLE) * coalesce(max(d.unit_m3), 0), 3)
            + round(CAST(coalesce(sum(CASE WHEN (plant = 'TCDC' AND location NOT IN ('V111', 'V112'))
                                        OR (plant = 'TCP7' AND location IN ('V001', 'V004')) THEN quantity END), 0) AS DOUBLE) * coalesce(max(d.unit_m3), 0), 3)
            + round(CAST(coalesce(sum(CASE WHEN plant = 'TCD4' AND location NOT IN ('V111', 'V112') THEN quantity END), 0) AS DOUBLE) * coalesce(max(d.unit_m3), 0), 3), 3) AS logistics_m3
    FROM stock s LEFT JOIN dims d USING (material_id)
    GROUP BY s.material_id
)
, demand AS (
    SELECT material_id, count(DISTINCT order_id) AS open_orders, round(sum(base_quantity * unit_m3), 3) AS open_m3
    FROM lines WHERE is_open GROUP BY material_id
)
SELECT coalesce(s.material_id, d.material_id) AS material_id,
       coalesce(s.logistics_m3, 0.0) AS logistics_m3, coalesce(d.open_m3, 0.0) AS open_m3,
       coalesce(d.open_orders, 0) AS open_orders,
       round(CASE WHEN coalesce(d.open_m3, 0.0) <> 0 THEN coalesce(s.logistics_m3, 0.0) / d.open_m3 END, 4) AS cover_ratio
FROM stock_m3 s FULL JOIN demand d USING (material_id)
