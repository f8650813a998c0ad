-- Production and shipping stage of each export line in the window.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(committed, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
                     THEN CAST(try_strptime(substr(committed, 1, 10), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(committed, '[0-9]{8}')
                     THEN CAST(try_strptime(committed, '%Y%m%d') AS DATE) END AS committed_date,
           CASE WHEN length(order_id) >= 10 THEN order_id ELSE lpad(order_id, 10, '0') END AS order_key,
           CASE WHEN length(line_no) >= 6 THEN line_no ELSE lpad(line_no, 6, '0') END AS line_key
    FROM export_line
), lines AS (
    SELECT p.order_key, p.line_key,
           coalesce(upper(trim(p.credit)) = 'B', false) AS blocked,
           coalesce(trim(p.booking) <> '', false) AS booked,
           coalesce(trim(i.rejection_code) <> '', false) AS rejected,
           upper(trim(p.production_state)) AS state, upper(trim(p.goods_issued)) AS issued,
           round(p.ordered_m3, 3) AS ordered, round(p.to_produce_m3, 3) AS left_m3
    FROM parsed p
    LEFT JOIN order_item i ON i.order_id = p.order_key AND i.line_no = p.line_key
    WHERE p.committed_date >= DATE '2025-12-15'
), staged AS (
    SELECT order_key, line_key,
           CASE WHEN rejected AND NOT blocked THEN 'Rechazado'
                WHEN issued = 'S' THEN 'Enviado'
                WHEN booked THEN 'Envio programado'
                WHEN blocked THEN 'Bloqueo crédito'
                WHEN left_m3 = 0 OR state IN ('CUMP', 'SOBR') THEN 'Producido'
                WHEN state = 'PEND' AND ordered > left_m3 THEN 'En producción'
                WHEN state = 'PEND' AND ordered <= left_m3 THEN 'Recibido'
                ELSE 'Sin estado' END AS stage
    FROM lines
)
SELECT order_key, line_key, stage,
       CAST(CASE stage WHEN 'Recibido' THEN 1 WHEN 'En producción' THEN 2 WHEN 'Producido' THEN 3
                       WHEN 'Envio programado' THEN 4 WHEN 'Enviado' THEN 5 END AS INTEGER) AS stage_no
FROM staged
