-- Per in-scope line late in progress or pending: band of days late or left, with rank.
WITH scoped AS (
    SELECT * FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11'
      AND created >= DATE '2026-01-01' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), dated AS (
    SELECT *,
           coalesce(len(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'RE'
                                                 AND p.customer_id IN ('0001000000'))) > 0, false) AS key_account,
           CASE WHEN guarantee_date IN (DATE '0001-01-01', DATE '9999-12-31') THEN NULL
                WHEN year(guarantee_date) = 2027 THEN CAST(guarantee_date - INTERVAL 1 YEAR AS DATE)
                ELSE guarantee_date END AS repaired
    FROM scoped
), headers AS (
    SELECT *,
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
    SELECT i.*, h.created, h.credit_status, h.channel, h.incoterm, h.customer_po, h.terms_po,
           h.partners, h.key_account, h.valid_until, h.preferred,
           date_diff('day', DATE '2026-06-15', h.valid_until) AS days_left,
           date_diff('day', h.preferred, DATE '2026-06-15') AS days_late,
           d.first_created, d.gi, d.delivered, v.invoiced_on,
           coalesce(d.delivered, 0) >= i.quantity AS full_qty,
           d.gi IS NOT NULL AND v.invoiced_on IS NOT NULL AS done
    FROM order_item i
    JOIN headers h USING (order_id)
    LEFT JOIN deliveries d USING (order_id, line_no)
    LEFT JOIN invoices v USING (order_id, line_no)
), classified AS (
    SELECT *,
           CASE WHEN gi IS NOT NULL THEN 'Despachado'
                WHEN incoterm IN ('CCR', 'CIR') THEN 'Cliente retira'
                WHEN first_created IS NOT NULL THEN 'Planificado'
                ELSE 'No planificado' END AS shipment_status,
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
)
SELECT order_id, line_no,
       CASE WHEN fulfilment = 'Atrasado en curso' THEN
                CASE WHEN days_late <= 7 THEN '-7 a 0 días' WHEN days_late <= 15 THEN '-15 a -7 días'
                     WHEN days_late <= 30 THEN '-30 a -15 días' WHEN days_late <= 45 THEN '-45 a -30 días'
                     WHEN days_late <= 60 THEN '-60 a -45 días' ELSE 'Menos de -60 días' END
            WHEN fulfilment = 'Pendiente' THEN
                CASE WHEN days_left <= 7 THEN '0-7 días' WHEN days_left <= 15 THEN '7-15 días'
                     WHEN days_left <= 30 THEN '15-30 días' WHEN days_left <= 45 THEN '30-45 días'
                     WHEN days_left <= 60 THEN '45-60 días' ELSE 'Más de 60 días' END END AS band,
       CAST(CASE WHEN fulfilment = 'Atrasado en curso' THEN
                CASE WHEN days_late <= 7 THEN 6 WHEN days_late <= 15 THEN 5 WHEN days_late <= 30 THEN 4
                     WHEN days_late <= 45 THEN 3 WHEN days_late <= 60 THEN 2 ELSE 1 END
            WHEN fulfilment = 'Pendiente' THEN
                CASE WHEN days_left <= 7 THEN 7 WHEN days_left <= 15 THEN 8 WHEN days_left <= 30 THEN 9
                     WHEN days_left <= 45 THEN 10 WHEN days_left <= 60 THEN 11 ELSE 12 END END AS INTEGER) AS band_rank
FROM classified
