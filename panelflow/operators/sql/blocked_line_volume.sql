-- Per export line in the window: volume restored for credit-blocked lines and its origin.
WITH parsed AS (
    SELECT *,
           CASE WHEN length(order_id) >= 10 THEN order_id ELSE lpad(order_id, 10, '0') END AS order_key,
           CASE WHEN length(line_no) >= 6 THEN line_no ELSE lpad(line_no, 6, '0') END AS line_key,
           CASE WHEN regexp_full_match(committed, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
                     THEN CAST(try_strptime(substr(committed, 1, 10), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(committed, '[0-9]{8}')
                     THEN CAST(try_strptime(committed, '%Y%m%d') AS DATE) END AS committed_date,
           CASE WHEN regexp_full_match(window_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
                     THEN CAST(try_strptime(substr(window_start, 1, 10), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(window_start, '[0-9]{8}')
                     THEN CAST(try_strptime(window_start, '%Y%m%d') AS DATE) END AS window_start_date,
           CASE WHEN regexp_full_match(voyage_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
                     THEN CAST(try_strptime(substr(voyage_start, 1, 10), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(voyage_start, '[0-9]{8}')
                     THEN CAST(try_strptime(voyage_start, '%Y%m%d') AS DATE) END AS voyage_start_date,
           coalesce(upper(trim(credit)) = 'B', false) AS blocked,
           coalesce(upper(trim(vessel)) = 'CAMION', false) AS truck,
           coalesce(trim(booking) <> '', false) AS booked,
           CASE WHEN trim(booking) <> '' THEN trim(booking)
                ELSE 'SIN_BOOKING|' || coalesce(trim(vessel), '') || '|' || coalesce(voyage_start, '') END AS shipment_key,
           round(ordered_m3, 3) AS ordered, round(to_produce_m3, 3) AS left_m3
    FROM export_line
), window_rows AS (
    SELECT p.*, i.order_id IS NOT NULL AS has_item, i.material_id AS item_material, i.quantity AS item_quantity,
           i.sales_unit AS item_unit, coalesce(trim(i.rejection_code) <> '', false) AS rejected
    FROM parsed p
    LEFT JOIN order_item i ON i.order_id = p.order_key AND i.line_no = p.line_key
    WHERE p.committed_date >= DATE '2025-12-15'
), cascade AS (
    SELECT material_id, units, base_unit,
           coalesce(
               list_max(list_transform(list_filter(units, lambda u: u.unit = 'M3'),
                        lambda u: CASE WHEN u.numerator <> 0 THEN CAST(u.denominator AS DOUBLE) / CAST(u.numerator AS DOUBLE) END)),
               list_max(list_transform(list_filter(units, lambda u: u.unit IN ('DM3', 'CDM', 'L')),
                        lambda u: CASE WHEN u.numerator <> 0 THEN CAST(u.denominator AS DOUBLE) / CAST(u.numerator AS DOUBLE) END)) / 1000.0,
               list_max(list_transform(list_filter(units, lambda u: u.unit = 'CM3'),
                        lambda u: CASE WHEN u.numerator <> 0 THEN CAST(u.denominator AS DOUBLE) / CAST(u.numerator AS DOUBLE) END)) / 1000000.0,
               CASE WHEN volume <> 0 THEN CAST(volume AS DOUBLE) * CASE volume_unit WHEN 'M3' THEN 1.0
                    WHEN 'DM3' THEN 0.001 WHEN 'CDM' THEN 0.001 WHEN 'L' THEN 0.001
                    WHEN 'CM3' THEN 0.000001 END END) AS m3_per_base,
           CASE WHEN list_max(list_transform(list_filter(units, lambda u: u.unit = 'M3'),
                        lambda u: CASE WHEN u.numerator <> 0 THEN 1 END)) IS NOT NULL THEN 'MARM_M3'
                WHEN list_max(list_transform(list_filter(units, lambda u: u.unit IN ('DM3', 'CDM', 'L')),
                        lambda u: CASE WHEN u.numerator <> 0 THEN 1 END)) IS NOT NULL THEN 'MARM_DM3'
                WHEN list_max(list_transform(list_filter(units, lambda u: u.unit = 'CM3'),
                        lambda u: CASE WHEN u.numerator <> 0 THEN 1 END)) IS NOT NULL THEN 'MARM_CM3'
                WHEN volume <> 0 AND volume_unit IN ('M3', 'DM3', 'CDM', 'L', 'CM3') THEN 'MARA_VOLUM' END AS method
    FROM material
), restored AS (
    SELECT w.*, c.method,
           CASE WHEN w.blocked THEN round(CAST(w.item_quantity AS DOUBLE) * coalesce(
                    list_max(list_transform(list_filter(c.units, lambda u: u.unit = w.item_unit),
                             lambda u: CASE WHEN u.denominator <> 0 THEN CAST(u.numerator AS DOUBLE) / CAST(u.denominator AS DOUBLE) END)),
                    CASE WHEN w.item_unit = c.base_unit THEN 1.0 END) * c.m3_per_base, 3)
                ELSE w.ordered END AS restored_m3
    FROM window_rows w LEFT JOIN cascade c ON c.material_id = w.item_material
), staged AS (
    SELECT *,
           CASE WHEN rejected AND NOT blocked THEN 'Rechazado'
                WHEN upper(trim(goods_issued)) = 'S' THEN 'Enviado'
                WHEN booked THEN 'Envio programado'
                WHEN blocked THEN 'Bloqueo crédito'
                WHEN left_m3 = 0 OR upper(trim(production_state)) IN ('CUMP', 'SOBR') THEN 'Producido'
                WHEN upper(trim(production_state)) = 'PEND' AND ordered > left_m3 THEN 'En producción'
                WHEN upper(trim(production_state)) = 'PEND' AND ordered <= left_m3 THEN 'Recibido'
                ELSE 'Sin estado' END AS stage
    FROM restored
), numbered AS (
    SELECT *, CASE stage WHEN 'Recibido' THEN 1 WHEN 'En producción' THEN 2 WHEN 'Producido' THEN 3
                         WHEN 'Envio programado' THEN 4 WHEN 'Enviado' THEN 5 END AS stage_no
    FROM staged
)
SELECT order_key, line_key, blocked AS is_blocked, restored_m3,
       CASE WHEN NOT blocked THEN 'ORIGINAL' WHEN NOT has_item THEN 'SIN_POSICION_VBAP'
            WHEN restored_m3 IS NULL THEN 'SIN_CONVERSION' ELSE method END AS origin
FROM numbered
