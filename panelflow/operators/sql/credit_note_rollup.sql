-- Per order line: credit notes reached through any edge.
SELECT f.order_id, f.line_no,
       array_to_string(list_sort(list_distinct(list(f.target_id))), ', ') AS credit_note_ids,
       max(b.billed) AS last_credit_note,
       CASE WHEN max(b.billed) IS NOT NULL THEN 'S' ELSE 'N' END AS has_credit_note
FROM doc_flow f JOIN billing_header b ON b.billing_id = f.target_id
WHERE b.billing_type = 'ZNC'
GROUP BY f.order_id, f.line_no
