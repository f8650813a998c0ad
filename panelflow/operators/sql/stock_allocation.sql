-- Logistics stock promised to open order lines in the order of their preferred dates.
WITH scoped AS (
    SELECT * FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11'
      AND created >= DATE '2026-01-01' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), deadlines AS (
    SELECT order_id, created,
           CASE WHEN coalesce(len(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'RE'
                                                   AND p.customer_id = '0001000000')) > 0, false)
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
    SELECT DISTINCT e.order_id, e.line_no
    FROM doc_flow e JOIN delivery d ON d.delivery_id = e.target_id
    WHERE e.target_type = 'J' AND d.goods_issue <> DATE '0001-01-01'
), lines AS (
    SELECT i.order_id, i.line_no, i.material_id, k.preferred, k.created,
           CAST(round(CAST(i.quantity AS DOUBLE) * coalesce(
               list_max(list_transform(list_filter(m.units, lambda u: u.unit = i.sales_unit),
                        lambda u: CASE WHEN u.denominator <> 0
                                       THEN CAST(u.numerator AS DOUBLE) / CAST(u.denominator AS DOUBLE) END)),
               1.0), 3) AS DECIMAL(28, 3)) AS needed
    FROM order_item i
    JOIN deadlines k USING (order_id)
    LEFT JOIN material m USING (material_id)
    ANTI JOIN shipped s USING (order_id, line_no)
    WHERE k.valid_until >= DATE '2026-06-15' AND coalesce(trim(i.rejection_code), '') = ''
), supply AS (
    SELECT material_id, sum(quantity) AS units
    FROM stock
    WHERE (plant IN ('TCDS', 'TCDC', 'TCD4') AND location NOT IN ('V111', 'V112'))
       OR (plant = 'TCP7' AND location IN ('V001', 'V004'))
    GROUP BY material_id
), placed AS (
    SELECT l.*, greatest(coalesce(s.units, 0) - coalesce(sum(needed) OVER (
               PARTITION BY material_id ORDER BY preferred, created, order_id, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS left_units
    FROM lines l LEFT JOIN supply s USING (material_id)
    WHERE needed > 0
)
SELECT order_id, line_no, material_id, needed AS needed_units,
       CAST(least(needed, left_units) AS DECIMAL(28, 3)) AS allocated_units,
       CASE WHEN left_units = 0 THEN 'Sin stock'
            WHEN left_units < needed THEN 'Stock parcial'
            ELSE 'Stock disponible' END AS coverage
FROM placed
