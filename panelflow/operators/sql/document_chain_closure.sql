-- Recursive closure of document-flow edges from each root order line; per document the fewest
-- hops and the least type among the edges reaching it at that distance.
WITH RECURSIVE edges AS (
    SELECT DISTINCT order_id AS src_id, line_no AS src_line, target_id, target_line, target_type
    FROM doc_flow
), roots AS (
    SELECT DISTINCT src_id, src_line FROM edges e
    WHERE NOT EXISTS (SELECT 1 FROM edges t WHERE t.target_id = e.src_id AND t.target_line = e.src_line)
), walk(root_id, root_line, node_id, node_line, doc_type, hops) AS (
    SELECT r.src_id, r.src_line, e.target_id, e.target_line, e.target_type, 1
    FROM roots r JOIN edges e USING (src_id, src_line)
    UNION
    SELECT w.root_id, w.root_line, e.target_id, e.target_line, e.target_type, w.hops + 1
    FROM walk w JOIN edges e ON e.src_id = w.node_id AND e.src_line = w.node_line
), best AS (
    SELECT root_id, root_line, node_id, min(hops) AS hops FROM walk GROUP BY ALL
)
SELECT b.root_id AS order_id, b.root_line AS line_no, b.node_id AS document_id,
       min(w.doc_type) AS document_type, CAST(b.hops AS INTEGER) AS hops
FROM best b
JOIN walk w ON w.root_id = b.root_id AND w.root_line = b.root_line
           AND w.node_id = b.node_id AND w.hops = b.hops
GROUP BY b.root_id, b.root_line, b.node_id, b.hops
