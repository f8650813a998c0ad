-- Per order line: sorted distinct invoice numbers and types, latest billing date, flag.
WITH edges AS (
    SELECT f.order_id, f.line_no, f.target_id, b.billing_type, b.billed
    FROM doc_flow f JOIN billing_header b ON b.billing_id = f.target_id
    WHERE f.target_type = 'M'
)
SELECT order_id, line_no,
       array_to_string(list_sort(list_distinct(list(target_id))), ', ') AS invoice_ids,
       array_to_string(list_sort(list_distinct(list(billing_type))), ', ') AS invoice_types,
       max(billed) AS last_invoiced,
       CASE WHEN max(billed) IS NOT NULL THEN 'S' ELSE 'N' END AS invoiced
FROM edges
GROUP BY order_id, line_no
