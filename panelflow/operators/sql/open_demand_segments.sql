-- Per in-scope line: open volume and units spread over six urgency segments.
WITH scoped AS (
    SELECT * FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11'
      AND created >= DATE '2026-01-01' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), deadlines AS (
    SELECT order_id,
           CASE WHEN coalesce(len(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'RE'
                                                   AND p.customer_id IN ('0001000000'))) > 0, false)
                 AND date_diff('day', created,
                               CASE WHEN guarantee_date IN (DATE '0001-01-01', DATE '9999-12-31') THEN NULL
                                    WHEN year(guarantee_date) = 2027 THEN CAST(guarantee_date - INTERVAL 1 YEAR AS DATE)
                                    ELSE guarantee_date END) BETWEEN 0 AND 360
                THEN CASE WHEN year(guarantee_date) = 2027 THEN CAST(guarantee_date - INTERVAL 1 YEAR AS DATE)
                          ELSE guarantee_date END
                ELSE created + 60 END AS valid_until,
           coalesce(requested_date, created + 60) AS preferred
    FROM scoped
), shipped AS (
    SELECT e.order_id, e.line_no,
           max(CASE WHEN d.goods_issue <> DATE '0001-01-01' THEN d.goods_issue END) AS gi
    FROM doc_flow e JOIN delivery d ON d.delivery_id = e.target_id
    WHERE e.target_type = 'J'
    GROUP BY e.order_id, e.line_no
), lines AS (
    SELECT i.order_id, i.line_no, i.material_id, k.valid_until, k.preferred, s.gi,
           CAST(i.quantity AS DOUBLE) * coalesce(
               list_max(list_transform(list_filter(m.units, lambda u: u.unit = i.sales_unit),
                        lambda u: CASE WHEN u.denominator <> 0
                                       THEN CAST(u.numerator AS DOUBLE) / CAST(u.denominator AS DOUBLE) END)),
               1.0) AS base_quantity,
           coalesce(CAST(m.volume AS DOUBLE) * CASE m.volume_unit WHEN 'CDM' THEN 0.001
                                                                  WHEN 'CM3' THEN 0.000001
                                                                  ELSE 1.0 END, 0.0) AS unit_m3
    FROM order_item i
    JOIN deadlines k USING (order_id)
    LEFT JOIN material m USING (material_id)
    LEFT JOIN shipped s USING (order_id, line_no)
), flagged AS (
    SELECT *, valid_until >= DATE '2026-06-15' AND gi IS NULL AS is_open,
           date_diff('day', DATE '2026-06-15', preferred) AS d
    FROM lines
), valued AS (
    SELECT *, CASE WHEN is_open THEN base_quantity ELSE 0.0 END AS open_units,
           CASE WHEN is_open THEN base_quantity * unit_m3 ELSE 0.0 END AS open_m3,
           CASE WHEN d <= 7 THEN 1 WHEN d <= 15 THEN 2 WHEN d <= 30 THEN 3 WHEN d <= 45 THEN 4
                WHEN d <= 60 THEN 5 ELSE 6 END AS seg
    FROM flagged
)
SELECT order_id, line_no, material_id, coalesce(is_open, false) AS is_open, open_units, open_m3,
       CASE WHEN seg = 1 THEN open_m3 ELSE 0.0 END AS seg1_m3,
       CASE WHEN seg = 2 THEN open_m3 ELSE 0.0 END AS seg2_m3,
       CASE WHEN seg = 3 THEN open_m3 ELSE 0.0 END AS seg3_m3,
       CASE WHEN seg = 4 THEN open_m3 ELSE 0.0 END AS seg4_m3,
       CASE WHEN seg = 5 THEN open_m3 ELSE 0.0 END AS seg5_m3,
       CASE WHEN seg = 6 THEN open_m3 ELSE 0.0 END AS seg6_m3
FROM valued
