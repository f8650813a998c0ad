-- Per in-scope order: units ordered and delivered, fulfilment category and shipment state.
WITH scoped AS (
    SELECT * FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11'
      AND created >= DATE '2026-01-01' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), dated AS (
    SELECT order_id, created, requested_date, incoterm,
           coalesce(len(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'RE'
                                                 AND p.customer_id IN ('0001000000'))) > 0, false) AS key_account,
           CASE WHEN guarantee_date IN (DATE '0001-01-01', DATE '9999-12-31') THEN NULL
                WHEN year(guarantee_date) = 2027 THEN CAST(guarantee_date - INTERVAL 1 YEAR AS DATE)
                ELSE guarantee_date END AS repaired
    FROM scoped
), deadlines AS (
    SELECT order_id, key_account, incoterm,
           CASE WHEN key_account AND date_diff('day', created, repaired) BETWEEN 0 AND 360
                THEN repaired ELSE created + 60 END AS valid_until,
           coalesce(requested_date, created + 60) AS preferred
    FROM dated
), deliveries AS (
    SELECT e.order_id, e.line_no, min(d.created) AS first_created,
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
    SELECT i.order_id, i.quantity, d.delivered, k.valid_until,
           CASE WHEN d.gi IS NOT NULL THEN 'Despachado'
                WHEN k.incoterm IN ('CCR', 'CIR') THEN 'Cliente retira'
                WHEN d.first_created IS NOT NULL THEN 'Planificado'
                ELSE 'No planificado' END AS shipment_status,
           CASE WHEN k.key_account THEN
                    CASE WHEN d.gi IS NOT NULL AND v.invoiced_on IS NOT NULL AND d.gi <= k.valid_until THEN 'x'
                         WHEN DATE '2026-06-15' > k.valid_until THEN 'Venta perdida'
                         ELSE 'Pendiente' END
                ELSE
                    CASE WHEN d.gi IS NOT NULL AND v.invoiced_on IS NOT NULL AND d.gi <= k.preferred THEN 'x'
                         WHEN d.gi IS NOT NULL AND v.invoiced_on IS NOT NULL AND d.gi <= k.valid_until THEN 'Cumplido con atraso'
                         WHEN DATE '2026-06-15' > k.valid_until THEN 'Venta perdida'
                         WHEN DATE '2026-06-15' > k.preferred THEN 'Atrasado en curso'
                         ELSE 'Pendiente' END
           END AS fulfilment
    FROM order_item i
    JOIN deadlines k USING (order_id)
    LEFT JOIN deliveries d USING (order_id, line_no)
    LEFT JOIN invoices v USING (order_id, line_no)
), orders AS (
    SELECT order_id,
           sum(quantity) AS ordered, sum(coalesce(delivered, 0)) AS delivered,
           max(valid_until) AS valid_until,
           bool_or(fulfilment IN ('Cumplido con atraso', 'Atrasado en curso')) AS any_late,
           count(*) AS n, count(*) FILTER (WHERE shipment_status = 'Despachado') AS n_shipped,
           bool_or(shipment_status = 'Cliente retira') AS any_pickup,
           bool_or(shipment_status = 'Planificado') AS any_planned
    FROM lines GROUP BY order_id
)
SELECT order_id,
       CAST(ordered AS DECIMAL(28, 3)) AS ordered_units,
       CAST(delivered AS DECIMAL(28, 3)) AS delivered_units,
       CASE WHEN delivered = 0 AND valid_until >= DATE '2026-06-15' THEN 'Pendiente'
            WHEN delivered = 0 THEN 'Venta perdida'
            WHEN delivered < ordered THEN 'Cumple parcial'
            WHEN any_late THEN 'Cumplido con atraso'
            ELSE 'Cumplido' END AS order_fulfilment,
       CASE WHEN n_shipped = n THEN 'Despachado total'
            WHEN n_shipped > 0 THEN 'Despachado parcial'
            WHEN any_pickup THEN 'Cliente retira'
            WHEN any_planned THEN 'Planificado'
            ELSE 'No planificado' END AS order_shipment
FROM orders
