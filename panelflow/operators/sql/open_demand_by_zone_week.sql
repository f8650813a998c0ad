-- Open m3 and gross kg per logistics zone and preferred week, with trucks needed.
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
                ELSE created + 60 END AS valid_until,
           coalesce(requested_date, created + 60) AS preferred
    FROM scoped
), shipped AS (
    SELECT e.order_id, e.line_no,
           max(CASE WHEN d.goods_issue <> DATE '0001-01-01' THEN d.goods_issue END) AS gi
    FROM doc_flow e JOIN delivery d ON d.delivery_id = e.target_id
    WHERE e.target_type = 'J'
    GROUP BY e.order_id, e.line_no
), lines AS (
    SELECT i.order_id, k.preferred,
           k.valid_until >= DATE '2026-06-15' AND s.gi IS NULL AS is_open,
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
    FROM order_item i
    JOIN deadlines k USING (order_id)
    LEFT JOIN material m USING (material_id)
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
), routed AS (
    SELECT e.order_id,
           CASE WHEN c.region IN ('13', 'SA') THEN 'Zona Metropolitana'
                WHEN c.region IN ('05', '06', '18') THEN 'Zona Centro Norte'
                WHEN c.region IN ('03', '04') THEN 'Zona Norte Chico'
                WHEN c.region IN ('01', '02', '15', '17') THEN 'Zona Norte Grande'
                WHEN c.region IN ('07', '08', '19', '20', '21') THEN 'Zona Centro Sur'
                WHEN c.region IN ('09', '10', '14', '22', '23') THEN 'Zona Sur'
                WHEN c.region IN ('11', '12', '16', '24') THEN 'Zona Austral'
                ELSE 'Región No Configurada' END AS zone,
           CASE WHEN c.region IN ('13', 'SA', '05', '06', '18') THEN 17
                WHEN c.region IN ('03', '04', '01', '02', '15', '17', '07', '08', '19', '20', '21',
                                  '09', '10', '14', '22', '23', '11', '12', '16', '24') THEN 44 END AS max_m3,
           CASE WHEN c.region IN ('13', 'SA', '05', '06', '18') THEN 16000
                WHEN c.region IN ('03', '04', '01', '02', '15', '17', '07', '08', '19', '20', '21',
                                  '09', '10', '14', '22', '23', '11', '12', '16', '24') THEN 28000 END AS max_kg
    FROM exploded e LEFT JOIN customer_master c ON c.customer_id = e.ship_to
), agg AS (
    SELECT r.zone, CAST(date_trunc('week', l.preferred) AS DATE) AS week, count(*) AS open_lines,
           count(DISTINCT l.order_id) AS open_orders, round(sum(l.q * l.um3), 3) AS open_m3,
           round(sum(coalesce(l.q * l.ukg, 0)), 3) AS open_kg, max(r.max_m3) AS max_m3, max(r.max_kg) AS max_kg
    FROM lines l JOIN routed r USING (order_id)
    WHERE l.is_open
    GROUP BY ALL
)
SELECT *, CAST(greatest(ceil(open_m3 / max_m3), ceil(open_kg / max_kg)) AS BIGINT) AS trucks_needed FROM agg
