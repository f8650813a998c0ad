-- Date of the lowest-numbered schedule entry of each line; same number: earliest date first.
WITH entries AS (
    SELECT order_id, line_no, unnest(schedule) AS s FROM order_item WHERE len(schedule) > 0
), ranked AS (
    SELECT order_id, line_no, s.scheduled AS first_scheduled,
           row_number() OVER (PARTITION BY order_id, line_no
                              ORDER BY s.sequence NULLS LAST, s.scheduled NULLS LAST) AS rn
    FROM entries
)
SELECT order_id, line_no, first_scheduled FROM ranked WHERE rn = 1
