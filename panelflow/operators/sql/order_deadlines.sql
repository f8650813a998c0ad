-- Per in-scope order: repaired guarantee, key account, validity, preferred date and day counts.
WITH scoped AS (
    SELECT * FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11'
      AND created >= DATE '2026-01-01' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), dated AS (
    SELECT order_id, created, requested_date,
           coalesce(len(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'RE'
                                                 AND p.customer_id IN ('0001000000'))) > 0, false)
               AS is_key_account,
           CASE WHEN guarantee_date IN (DATE '0001-01-01', DATE '9999-12-31') THEN NULL
                WHEN year(guarantee_date) = 2027 THEN CAST(guarantee_date - INTERVAL 1 YEAR AS DATE)
                ELSE guarantee_date END AS guarantee_repaired
    FROM scoped
), valid AS (
    SELECT *,
           CASE WHEN is_key_account AND date_diff('day', created, guarantee_repaired) BETWEEN 0 AND 360
                THEN guarantee_repaired ELSE created + 60 END AS valid_until,
           coalesce(requested_date, created + 60) AS preferred
    FROM dated
)
SELECT order_id, is_key_account, guarantee_repaired, valid_until, preferred,
       CAST(date_diff('day', DATE '2026-06-15', valid_until) AS INTEGER) AS days_left,
       CAST(date_diff('day', preferred, DATE '2026-06-15') AS INTEGER) AS days_late
FROM valid
