-- Export lines committed from six months before the reporting date on, normalised.
WITH parsed AS (
    SELECT *,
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
                     THEN CAST(try_strptime(voyage_start, '%Y%m%d') AS DATE) END AS voyage_start_date
    FROM export_line
)
SELECT CASE WHEN length(order_id) >= 10 THEN order_id ELSE lpad(order_id, 10, '0') END AS order_key,
       CASE WHEN length(line_no) >= 6 THEN line_no ELSE lpad(line_no, 6, '0') END AS line_key,
       coalesce(upper(trim(credit)) = 'B', false) AS is_blocked,
       coalesce(upper(trim(vessel)) = 'CAMION', false) AS is_truck,
       coalesce(trim(booking) <> '', false) AS has_booking,
       CASE WHEN trim(booking) <> '' THEN trim(booking)
            ELSE 'SIN_BOOKING|' || coalesce(trim(vessel), '') || '|' || coalesce(voyage_start, '') END AS shipment_key,
       round(ordered_m3, 3) AS ordered_m3,
       round(to_produce_m3, 3) AS to_produce_m3,
       committed_date, window_start_date, voyage_start_date,
       production_state, goods_issued, destination
FROM parsed
WHERE committed_date >= DATE '2025-12-15'
