-- Per order line with sea transport: earliest parsed creation date, and the first transport
-- id by raw date text (NULL first) then id.
WITH t AS (
    SELECT f.order_id, f.line_no, x.transport_id, x.created
    FROM doc_flow f
    JOIN (SELECT delivery_id, unnest(transports, recursive := true) FROM delivery) x
      ON x.delivery_id = f.target_id
    WHERE f.target_type = 'J' AND trim(x.transport_type) = 'ZCL1' AND trim(x.mode) = '32'
)
SELECT order_id, line_no,
       min(CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
                     THEN CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(created, '[0-9]{8}')
                     THEN CAST(try_strptime(created, '%Y%m%d') AS DATE) END) AS transport_created,
       arg_min(transport_id, (created IS NOT NULL, created, transport_id)) AS first_transport_id
FROM t
GROUP BY order_id, line_no
