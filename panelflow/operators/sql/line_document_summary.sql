-- Deliveries, invoices, credit notes and returns of each order line in one row.
WITH d AS (
    SELECT e.order_id, e.line_no, min(x.created) AS first_delivery_created,
           max(CASE WHEN x.goods_issue <> DATE '0001-01-01' THEN x.goods_issue END) AS last_goods_issue,
           CAST(sum((SELECT sum(i.quantity) FROM unnest(x.items) AS t(i) WHERE i.line_no = e.target_line)) AS DECIMAL(18, 3)) AS delivered_qty
    FROM (SELECT DISTINCT order_id, line_no, target_id, target_line FROM doc_flow WHERE target_type = 'J') e
    JOIN delivery x ON x.delivery_id = e.target_id
    GROUP BY e.order_id, e.line_no
), b AS (
    SELECT f.order_id, f.line_no, f.target_id, f.target_type, h.billing_type, h.billed
    FROM doc_flow f JOIN billing_header h ON h.billing_id = f.target_id
), inv AS (
    SELECT order_id, line_no,
           array_to_string(list_sort(list_distinct(list(target_id))), ', ') AS invoice_ids,
           array_to_string(list_sort(list_distinct(list(billing_type))), ', ') AS invoice_types,
           max(billed) AS last_invoiced
    FROM b WHERE target_type = 'M' GROUP BY order_id, line_no
), cn AS (
    SELECT order_id, line_no, array_to_string(list_sort(list_distinct(list(target_id))), ', ') AS credit_note_ids,
           max(billed) AS last_credit_note
    FROM b WHERE billing_type = 'ZNC' GROUP BY order_id, line_no
), rt AS (
    SELECT order_id, line_no, array_to_string(list_sort(list_distinct(list(target_id))), ', ') AS return_ids,
           max(billed) AS last_return
    FROM b WHERE billing_type IN ('ZDEV', 'ZDV1') GROUP BY order_id, line_no
), keys AS (
    SELECT order_id, line_no FROM d UNION SELECT order_id, line_no FROM inv
    UNION SELECT order_id, line_no FROM cn UNION SELECT order_id, line_no FROM rt
)
SELECT k.order_id, k.line_no, d.first_delivery_created, d.last_goods_issue, d.delivered_qty,
       inv.invoice_ids, inv.invoice_types, inv.last_invoiced,
       CASE WHEN inv.last_invoiced IS NOT NULL THEN 'S' ELSE 'N' END AS invoiced,
       cn.credit_note_ids, cn.last_credit_note,
       CASE WHEN cn.last_credit_note IS NOT NULL THEN 'S' ELSE 'N' END AS has_credit_note,
       rt.return_ids, rt.last_return,
       CASE WHEN rt.last_return IS NOT NULL THEN 'S' ELSE 'N' END AS has_return
FROM keys k
LEFT JOIN d USING (order_id, line_no)
LEFT JOIN inv USING (order_id, line_no)
LEFT JOIN cn USING (order_id, line_no)
LEFT JOIN rt USING (order_id, line_no)
