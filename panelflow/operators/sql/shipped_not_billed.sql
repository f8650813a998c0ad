-- Order lines that left the warehouse and have no invoice that stands.
WITH edges AS (
    SELECT DISTINCT order_id, line_no, target_id, target_line, target_type FROM doc_flow
), shipped AS (
    SELECT e.order_id, e.line_no, max(d.goods_issue) AS shipped_on,
           sum((SELECT sum(i.quantity) FROM unnest(d.items) AS t(i) WHERE i.line_no = e.target_line)) AS qty
    FROM edges e JOIN delivery d ON d.delivery_id = e.target_id
    WHERE e.target_type = 'J' AND trim(d.movement_status) = 'C'
      AND d.goods_issue <> DATE '0001-01-01' AND d.goods_issue <= DATE '2026-06-15'
    GROUP BY e.order_id, e.line_no
), invoices AS (
    SELECT DISTINCT e.order_id, e.line_no, b.billing_id,
           EXISTS (SELECT 1 FROM billing_cancellation c WHERE c.cancelled_id = b.billing_id) AS void
    FROM edges e JOIN billing_header b ON b.billing_id = e.target_id
    WHERE e.target_type = 'M' AND b.billed IS NOT NULL AND b.billing_type NOT IN ('ZNC', 'ZDEV', 'ZDV1', 'S1')
), counted AS (
    SELECT order_id, line_no, count(*) FILTER (WHERE void) AS voids, count(*) FILTER (WHERE NOT void) AS standing
    FROM invoices GROUP BY order_id, line_no
)
SELECT i.order_id, i.line_no, s.shipped_on, CAST(s.qty AS DECIMAL(18, 3)) AS shipped_qty,
       coalesce(c.voids, 0) AS void_invoices, date_diff('day', s.shipped_on, DATE '2026-06-15') AS days_open, i.net_value
FROM order_item i
JOIN shipped s USING (order_id, line_no)
LEFT JOIN counted c USING (order_id, line_no)
WHERE coalesce(c.standing, 0) = 0
