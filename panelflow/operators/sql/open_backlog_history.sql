-- Open and late backlog per logistics zone, counted for each Monday on its own.
WITH scoped AS (
    SELECT *, CASE WHEN guarantee_date IN (DATE '0001-01-01', DATE '9999-12-31') THEN NULL
                   WHEN year(guarantee_date) = 2027 THEN CAST(guarantee_date - INTERVAL 1 YEAR AS DATE)
                   ELSE guarantee_date END AS repaired,
           list_transform(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'WE'),
                          lambda p: p.customer_id) AS ship_tos
    FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), deadlines AS (
    SELECT order_id, created,
           CASE WHEN coalesce(len(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'RE'
                                                   AND p.customer_id = '0001000000')) > 0, false)
                 AND date_diff('day', created, repaired) BETWEEN 0 AND 360
                THEN repaired ELSE created + 60 END AS valid_until,
           coalesce(requested_date, created + 60) AS preferred
    FROM scoped
), zones AS (
    SELECT DISTINCT s.order_id,
           CASE WHEN c.region IN ('13', 'SA') THEN 'Zona Metropolitana'
                WHEN c.region IN ('05', '06', '18') THEN 'Zona Centro Norte'
                WHEN c.region IN ('03', '04') THEN 'Zona Norte Chico'
                WHEN c.region IN ('01', '02', '15', '17') THEN 'Zona Norte Grande'
                WHEN c.region IN ('07', '08', '19', '20', '21') THEN 'Zona Centro Sur'
                WHEN c.region IN ('09', '10', '14', '22', '23') THEN 'Zona Sur'
                WHEN c.region IN ('11', '12', '16', '24') THEN 'Zona Austral'
                ELSE 'Región No Configurada' END AS zone
    FROM (SELECT order_id, unnest(CASE WHEN len(ship_tos) > 0 THEN ship_tos ELSE [NULL] END) AS ship_to FROM scoped) s
    LEFT JOIN customer_master c ON c.customer_id = s.ship_to
), lines AS (
    SELECT i.order_id, i.line_no, k.created, k.valid_until, k.preferred,
           round(CAST(i.quantity AS DOUBLE) * coalesce(
               list_max(list_transform(list_filter(m.units, lambda u: u.unit = i.sales_unit),
                        lambda u: CASE WHEN u.denominator <> 0
                                       THEN CAST(u.numerator AS DOUBLE) / CAST(u.denominator AS DOUBLE) END)), 1.0)
               * coalesce(CAST(m.volume AS DOUBLE) * CASE m.volume_unit WHEN 'CDM' THEN 0.001 WHEN 'CM3' THEN 0.000001
                                                                        ELSE 1.0 END, 0.0), 3) AS line_m3
    FROM order_item i
    JOIN deadlines k USING (order_id)
    LEFT JOIN material m USING (material_id)
), days AS (
    SELECT CAST(unnest(generate_series(DATE '2026-01-05', DATE '2026-06-15', INTERVAL 7 DAY)) AS DATE) AS day
), issued AS (
    SELECT e.order_id, e.line_no, d.goods_issue
    FROM doc_flow e JOIN delivery d ON d.delivery_id = e.target_id
    WHERE e.target_type = 'J' AND d.goods_issue <> DATE '0001-01-01'
)
SELECT d.day, z.zone, count(*) AS lines, count(DISTINCT l.order_id) AS orders, sum(l.line_m3) AS open_m3,
       coalesce(sum(l.line_m3) FILTER (WHERE l.preferred < d.day), 0.0) AS late_m3
FROM days d
JOIN lines l ON l.created < d.day AND l.valid_until >= d.day
JOIN zones z ON z.order_id = l.order_id
WHERE NOT EXISTS (SELECT 1 FROM issued s
                  WHERE s.order_id = l.order_id AND s.line_no = l.line_no AND s.goods_issue <= d.day)
GROUP BY d.day, z.zone
