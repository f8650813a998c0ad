-- Orphan rows per referential check across the replica tables.
SELECT 'item_without_header' AS "check",
       (SELECT count(*) FROM order_item WHERE order_id NOT IN (SELECT order_id FROM order_header)) AS orphans
UNION ALL
SELECT 'item_without_material',
       (SELECT count(*) FROM order_item WHERE material_id NOT IN (SELECT material_id FROM material))
UNION ALL
SELECT 'delivery_edge_without_delivery',
       (SELECT count(*) FROM doc_flow WHERE target_type = 'J'
          AND target_id NOT IN (SELECT delivery_id FROM delivery))
UNION ALL
SELECT 'billing_edge_without_billing',
       (SELECT count(*) FROM doc_flow WHERE target_type IN ('M', 'O')
          AND target_id NOT IN (SELECT billing_id FROM billing_header))
UNION ALL
SELECT 'export_without_item',
       (SELECT count(*) FROM export_line e
        WHERE NOT EXISTS (
            SELECT 1 FROM order_item i
            WHERE i.order_id = CASE WHEN length(e.order_id) >= 10 THEN e.order_id
                                    ELSE lpad(e.order_id, 10, '0') END
              AND i.line_no = CASE WHEN length(e.line_no) >= 6 THEN e.line_no
                                   ELSE lpad(e.line_no, 6, '0') END))
