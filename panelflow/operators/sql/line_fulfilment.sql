-- Per in-scope line: on-time-in-full category, key accounts judged against their validity.
WITH scoped AS (
    SELECT * FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11'
      AND created >= DATE '2026-01-01' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), dated AS (
    SELECT order_id, created, requested_date,
           coalesce(len(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'RE'
                                                 AND p.customer_id IN ('0001000000'))) > 0, false) AS key_account,
           CASE WHEN guarantee_date IN (DATE '0001-01-01', DATE '9999-12-31') THEN NULL
                WHEN year(guarantee_date) = 2027 THEN CAST(guarantee_date - INTERVAL 1 YEAR AS DATE)
                ELSE guarantee_date END AS repaired
    FROM scoped
), deadlines AS (
    SELECT order_id,  key_account,
           CASE WHEN key_account AND date_diff('day', created, repaired) BETWEEN 0 AND 360
                THEN repaired ELSE created + 60 END AS valid_until,
           coalesce(requested_date, created + 60) AS preferred
    FROM dated
), deliveries AS (
    SELECT e.order_id, e.line_no,
           max(CASE WHEN d.goods_issue <> DATE '0001-01-01' THEN d.goods_issue END) AS gi,
           sum((SELECT sum(i.quantity) FROM unnest(d.items) AS t(i) WHERE i.line_no = e.target_line)) AS delivered
    FROM (SELECT DISTINCT order_id, line_no, target_id, target_line FROM doc_flow WHERE target_type = 'J') e
    JOIN delivery d ON d.delivery_id = e.target_id
    GROUP BY e.order_id, e.line_no
), invoices AS (
    SELECT f.order_id, f.line_no, max(b.billed) AS invoiced_on
    FROM doc_flow f JOIN billing_header b ON b.billing_id = f.target_id
    WHERE f.target_type = 'M'
    GROUP BY f.order_id, f.line_no
), lines AS (
    SELECT i.order_id, i.line_no, i.quantity, k.key_account, k.valid_until, k.preferred,
           d.gi, coalesce(d.delivered, 0) >= i.quantity AS full_qty,
           d.gi IS NOT NULL AND v.invoiced_on IS NOT NULL AS done
    FROM order_item i
    JOIN deadlines k USING (order_id)
    LEFT JOIN deliveries d USING (order_id, line_no)
    LEFT JOIN invoices v USING (order_id, line_no)
)
SELECT order_id, line_no,
       CASE WHEN key_account THEN
                CASE WHEN done AND gi <= valid_until THEN CASE WHEN full_qty THEN 'Cumplido' ELSE 'Cumple parcial' END
                     WHEN DATE '2026-06-15' > valid_until THEN 'Venta perdida'
                     ELSE 'Pendiente' END
            ELSE
                CASE WHEN done AND gi <= preferred THEN CASE WHEN full_qty THEN 'Cumplido' ELSE 'Cumple parcial' END
                     WHEN done AND gi <= valid_until THEN 'Cumplido con atraso'
                     WHEN DATE '2026-06-15' > valid_until THEN 'Venta perdida'
                     WHEN DATE '2026-06-15' > preferred THEN 'Atrasado en curso'
                     ELSE 'Pendiente' END
       END AS fulfilment
FROM lines
