-- Per in-scope line and ship-to row: local stock, local and material demand, and positioning.
WITH scoped AS (
    SELECT * FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11'
      AND created >= DATE '2026-01-01' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), deadlines AS (
    SELECT order_id,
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
               1.0) * coalesce(m.unit_m3, 0.0) AS m3
    FROM order_item i
    JOIN deadlines k USING (order_id)
    LEFT JOIN dims m USING (material_id)
    LEFT JOIN shipped s USING (order_id, line_no)
), ship AS (
    SELECT order_id,
           list_transform(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'WE'),
                          lambda p: p.customer_id) AS ids
    FROM scoped
), exploded AS (
    SELECT order_id, unnest(ids) AS ship_to FROM ship WHERE len(ids) > 0
    UNION ALL
    SELECT order_id, NULL FROM ship WHERE len(ids) = 0
), routing AS (
    SELECT e.order_id, e.ship_to,
           CASE WHEN c.region IN ('13', 'SA', '05', '06', '18') THEN 'TCDS'
                WHEN c.region IN ('03', '04', '01', '02', '15', '17', '07', '08', '19', '20', '21',
                                  '09', '10', '14', '22', '23', '11', '12', '16', '24') THEN 'TCDC_TCD4' END AS centre
    FROM exploded e LEFT JOIN customer_master c ON c.customer_id = e.ship_to
), by_material AS (
    SELECT material_id, round(sum(m3), 3) AS open_m3 FROM lines WHERE is_open GROUP BY material_id
), by_centre AS (
    SELECT l.material_id, r.centre, round(sum(l.m3), 3) AS open_m3
    FROM lines l JOIN routing r USING (order_id)
    WHERE l.is_open AND r.centre IS NOT NULL
    GROUP BY l.material_id, r.centre
), stock_m3 AS (
    SELECT s.material_id,
        round(CAST(coalesce(sum(CASE WHEN plant = 'TCDS' AND location NOT IN ('V111', 'V112') THEN quantity END), 0) AS DOUBLE) * coalesce(max(d.unit_m3), 0), 3) AS tcds,
        round(CAST(coalesce(sum(CASE WHEN (plant = 'TCDC' AND location NOT IN ('V111', 'V112'))
                                       OR (plant = 'TCP7' AND location IN ('V001', 'V004')) THEN quantity END), 0) AS DOUBLE) * coalesce(max(d.unit_m3), 0), 3) AS tcdc,
        round(CAST(coalesce(sum(CASE WHEN plant = 'TCD4' AND location NOT IN ('V111', 'V112') THEN quantity END), 0) AS DOUBLE) * coalesce(max(d.unit_m3), 0), 3) AS tcd4
    FROM stock s LEFT JOIN dims d USING (material_id)
    GROUP BY s.material_id
), positioned AS (
    SELECT l.order_id, l.line_no, r.ship_to,
           CASE r.centre WHEN 'TCDS' THEN coalesce(st.tcds, 0)
                         WHEN 'TCDC_TCD4' THEN coalesce(st.tcdc, 0) + coalesce(st.tcd4, 0) END AS local_stock_m3,
           bc.open_m3 AS local_demand_m3,
           bm.open_m3 AS material_demand_m3,
           round(coalesce(st.tcds, 0) + coalesce(st.tcdc, 0) + coalesce(st.tcd4, 0), 3) AS logistics_m3
    FROM lines l
    LEFT JOIN routing r USING (order_id)
    LEFT JOIN stock_m3 st USING (material_id)
    LEFT JOIN by_centre bc ON bc.material_id = l.material_id AND bc.centre = r.centre
    LEFT JOIN by_material bm ON bm.material_id = l.material_id
)
SELECT order_id, line_no, ship_to, local_stock_m3, local_demand_m3, material_demand_m3,
       CASE WHEN coalesce(local_demand_m3, 0) = 0 THEN 'Posicionado'
            WHEN local_stock_m3 / local_demand_m3 < 0.5 AND coalesce(material_demand_m3, 0) > 0
                 AND logistics_m3 / material_demand_m3 >= 0.5 THEN 'Pendiente posicionar'
            WHEN local_stock_m3 / local_demand_m3 < 0.5 THEN 'Sin stock total'
            ELSE 'Posicionado' END AS positioning
FROM positioned
