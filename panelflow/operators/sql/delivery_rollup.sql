-- Per order line over distinct delivery edges: first delivery created, last real goods issue
-- and delivered quantity of the matching delivery items.
WITH edges AS (
    SELECT DISTINCT order_id, line_no, target_id, target_line
    FROM doc_flow WHERE target_type = 'J'
), joined AS (
    SELECT e.order_id, e.line_no, d.created, d.goods_issue,
           (SELECT sum(i.quantity) FROM unnest(d.items) AS t(i) WHERE i.line_no = e.target_line)
               AS qty
    FROM edges e JOIN delivery d ON d.delivery_id = e.target_id
)
SELECT order_id, line_no,
       min(created) AS first_delivery_created,
       max(CASE WHEN goods_issue <> DATE '0001-01-01' THEN goods_issue END) AS last_goods_issue,
       CAST(sum(qty) AS DECIMAL(18, 3)) AS delivered_qty
FROM joined
GROUP BY order_id, line_no
