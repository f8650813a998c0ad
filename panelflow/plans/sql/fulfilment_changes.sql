-- Order lines whose fulfilment category moved in the week before the latest order was created.
WITH days AS (
    SELECT max(created) AS report, max(created) - 7 AS prior FROM order_header
), moments AS (
    SELECT prior AS d, false AS latest FROM days UNION ALL SELECT report, true FROM days
), deadlines AS (
    SELECT order_id, created, key_account, coalesce(requested_date, created + 60) AS preferred,
           CASE WHEN key_account AND date_diff('day', created, repaired) BETWEEN 0 AND 360
                THEN repaired ELSE created + 60 END AS valid_until
    FROM (SELECT *, coalesce(len(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'RE'
                                                   AND p.customer_id = '0001000000')) > 0, false) AS key_account,
                 CASE WHEN guarantee_date IN (DATE '0001-01-01', DATE '9999-12-31') THEN NULL
                      WHEN year(guarantee_date) = 2027 THEN CAST(guarantee_date - INTERVAL 1 YEAR AS DATE)
                      ELSE guarantee_date END AS repaired
          FROM order_header
          WHERE order_type = 'ZPN' AND sales_org = 'CL11' AND created >= DATE '2026-01-01'
            AND (guarantee_date IS NULL OR guarantee_date <> created))
), shipped AS (
    SELECT m.d, e.order_id, e.line_no,
           max(CASE WHEN v.goods_issue <> DATE '0001-01-01' AND v.goods_issue <= m.d THEN v.goods_issue END) AS gi,
           sum((SELECT sum(i.quantity) FROM unnest(v.items) AS t(i) WHERE i.line_no = e.target_line)) AS delivered
    FROM (SELECT DISTINCT order_id, line_no, target_id, target_line FROM doc_flow WHERE target_type = 'J') e
    JOIN delivery v ON v.delivery_id = e.target_id
    JOIN moments m ON v.created <= m.d
    GROUP BY m.d, e.order_id, e.line_no
), invoiced AS (
    SELECT m.d, f.order_id, f.line_no, max(b.billed) AS billed
    FROM doc_flow f
    JOIN billing_header b ON b.billing_id = f.target_id
    JOIN moments m ON b.billed <= m.d
    WHERE f.target_type = 'M'
    GROUP BY m.d, f.order_id, f.line_no
), lines AS (
    SELECT i.order_id, i.line_no, m.d, m.latest, k.key_account, k.valid_until, k.preferred, s.gi,
           CASE WHEN coalesce(s.delivered, 0) >= i.quantity THEN 'Cumplido' ELSE 'Cumple parcial' END AS complete,
           s.gi IS NOT NULL AND b.billed IS NOT NULL AS done
    FROM order_item i
    JOIN deadlines k USING (order_id)
    JOIN moments m ON k.created < m.d
    LEFT JOIN shipped s ON s.order_id = i.order_id AND s.line_no = i.line_no AND s.d = m.d
    LEFT JOIN invoiced b ON b.order_id = i.order_id AND b.line_no = i.line_no AND b.d = m.d
), judged AS (
    SELECT *, CASE WHEN done AND gi <= CASE WHEN key_account THEN valid_until ELSE preferred END THEN complete
                   WHEN done AND NOT key_account AND gi <= valid_until THEN 'Cumplido con atraso'
                   WHEN d > valid_until THEN 'Venta perdida'
                   WHEN NOT key_account AND d > preferred THEN 'Atrasado en curso'
                   ELSE 'Pendiente' END AS category
    FROM lines
)
SELECT n.order_id, n.line_no, p.category AS category_before, n.category AS category_after, n.d AS report_date
FROM judged n
LEFT JOIN judged p ON p.order_id = n.order_id AND p.line_no = n.line_no AND NOT p.latest
WHERE n.latest AND n.category IS DISTINCT FROM p.category
