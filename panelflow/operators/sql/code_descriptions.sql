-- Per in-scope order: sales group, channel, division and delivery block with texts.
WITH scoped AS (
    SELECT * FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11'
      AND created >= DATE '2026-01-01' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), t AS (SELECT * FROM code_text WHERE language = 'S')
SELECT s.order_id,
       s.sales_group, (SELECT text FROM t WHERE domain = 'sales_group' AND code = s.sales_group) AS sales_group_text,
       s.channel, (SELECT text FROM t WHERE domain = 'channel' AND code = s.channel) AS channel_text,
       s.division, (SELECT text FROM t WHERE domain = 'division' AND code = s.division) AS division_text,
       s.delivery_block, (SELECT text FROM t WHERE domain = 'delivery_block' AND code = s.delivery_block) AS delivery_block_text
FROM scoped s
