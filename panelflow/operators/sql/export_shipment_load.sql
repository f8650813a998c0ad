-- Load of booked and shipped export shipments against the equipment reserved for them.
WITH parsed AS (
    SELECT *,
           CASE WHEN length(order_id) >= 10 THEN order_id ELSE lpad(order_id, 10, '0') END AS order_key,
           CASE WHEN length(line_no) >= 6 THEN line_no ELSE lpad(line_no, 6, '0') END AS line_key,
           CASE WHEN regexp_full_match(committed, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
                     THEN CAST(try_strptime(substr(committed, 1, 10), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(committed, '[0-9]{8}')
                     THEN CAST(try_strptime(committed, '%Y%m%d') AS DATE) END AS committed_date,
           coalesce(upper(trim(credit)) = 'B', false) AS blocked,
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
                    WHEN 'CM3' THEN 0.000001 END END) AS m3_per_base
    FROM material
), restored AS (
    SELECT w.*,
           CASE WHEN w.blocked THEN round(CAST(w.item_quantity AS DOUBLE) * coalesce(
                    list_max(list_transform(list_filter(c.units, lambda u: u.unit = w.item_unit),
                             lambda u: CASE WHEN u.denominator <> 0 THEN CAST(u.numerator AS DOUBLE) / CAST(u.denominator AS DOUBLE) END)),
                    CASE WHEN w.item_unit = c.base_unit THEN 1.0 END) * c.m3_per_base, 3)
                ELSE w.ordered END AS restored_m3
    FROM window_rows w LEFT JOIN cascade c ON c.material_id = w.item_material
), loads AS (
    SELECT shipment_key, count(*) AS lines, coalesce(sum(restored_m3), 0.0) AS load_m3,
           count(*) FILTER (WHERE restored_m3 IS NULL) AS unconverted_lines
    FROM restored
    WHERE NOT (rejected AND NOT blocked) AND (coalesce(upper(trim(goods_issued)) = 'S', false) OR booked)
    GROUP BY shipment_key
), reserved AS (
    SELECT CASE WHEN trim(booking) <> '' THEN trim(booking)
                ELSE 'SIN_BOOKING|' || coalesce(trim(vessel), '') || '|' || coalesce(voyage_start, '') END AS shipment_key,
           string_agg(DISTINCT equipment_type, ', ' ORDER BY equipment_type) AS equipment_types,
           CASE WHEN bool_and(units IS NOT NULL AND unit_capacity_m3 IS NOT NULL)
                THEN CAST(sum(units * unit_capacity_m3) AS DOUBLE) END AS capacity_m3
    FROM shipment_equipment
    GROUP BY 1
)
SELECT l.*, r.equipment_types, r.capacity_m3, CASE WHEN r.capacity_m3 <> 0 THEN l.load_m3 / r.capacity_m3 END AS utilisation
FROM loads l LEFT JOIN reserved r USING (shipment_key)
