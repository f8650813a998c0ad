-- Lines of domestic in-scope orders with header credit status and restored net value.
SELECT i.order_id, i.line_no, i.material_id, i.quantity, i.sales_unit,
       CAST(round(i.net_value * 100, 2) AS DECIMAL(18, 2)) AS net_value_clp,
       i.rejection_code, i.plant, h.credit_status, h.channel, h.created
FROM order_item i
JOIN order_header h USING (order_id)
WHERE h.order_type = 'ZPN' AND h.sales_org = 'CL11'
  AND h.created >= DATE '2026-01-01' AND h.created < DATE '2026-06-15'
  AND (h.guarantee_date IS NULL OR h.guarantee_date <> h.created)
