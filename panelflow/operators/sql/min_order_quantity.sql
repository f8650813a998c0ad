-- Greatest minimum order quantity of the sales entries for one organisation and channel.
SELECT material_id, max(s.min_order_qty) AS min_order_qty
FROM (SELECT material_id, unnest(sales) AS s FROM material)
WHERE s.sales_org = 'CL11' AND s.channel = '84'
GROUP BY material_id
