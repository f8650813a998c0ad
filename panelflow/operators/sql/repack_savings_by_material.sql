-- Per material with a suggested pack: lines and loose pieces breaking the current and the suggested pack.
WITH scoped AS (
    SELECT i.*, h.channel FROM order_item i JOIN order_header h USING (order_id)
    WHERE h.order_type = 'ZPN' AND h.sales_org = 'CL11'
      AND h.created >= DATE '2026-01-01' AND h.created < DATE '2026-06-15'
      AND (h.guarantee_date IS NULL OR h.guarantee_date <> h.created)
), modal AS (
    SELECT material_key, level_2, level_3 FROM (
        SELECT regexp_replace(trim(material_id), '^0+', '') AS material_key,
               nullif(trim(level_2), '') AS level_2, nullif(trim(level_3), '') AS level_3,
               nullif(trim(level_4), '') AS level_4, nullif(trim(level_5), '') AS level_5,
               count(*) AS n
        FROM material_class GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY material_key
                               ORDER BY n DESC, level_2 NULLS FIRST, level_3 NULLS FIRST,
                                        level_4 NULLS FIRST, level_5 NULLS FIRST) = 1
), packs AS (
    SELECT material_id, regexp_replace(trim(material_id), '^0+', '') AS material_key,
           list_max(list_transform(list_filter(units, lambda u: u.unit = 'PAK'), lambda u: u.numerator)) AS pack
    FROM material
), universe AS (
    SELECT s.material_id, s.quantity, p.pack
    FROM scoped s
    JOIN packs p USING (material_id)
    JOIN modal m ON m.material_key = p.material_key
    WHERE upper(trim(m.level_2)) IN ('AGLOMERADO', 'MDF')
      AND upper(trim(m.level_3)) IN ('RECUBIERTO', 'DESNUDO')
      AND s.sales_unit = 'ST' AND p.pack > 0 AND s.quantity > 0
      AND coalesce(s.channel, '') NOT IN ('15', '19')
), totals AS (
    SELECT material_id, count(*) AS n, max(pack) AS pack FROM universe GROUP BY material_id
), candidates AS (
    SELECT t.material_id, t.n, k
    FROM totals t, range(1, CAST(floor(t.pack) AS BIGINT) + 1) AS r(k)
    WHERE t.pack >= 1
), shares AS (
    SELECT c.material_id, c.k,
           count(*) FILTER (WHERE u.quantity % c.k = 0) / max(c.n) AS share
    FROM candidates c JOIN universe u USING (material_id)
    GROUP BY c.material_id, c.k
), suggested AS (
    SELECT material_id, max(k) AS k FROM shares WHERE share >= 0.8 GROUP BY material_id
)
SELECT u.material_id, max(u.pack) AS pack_size, CAST(max(s.k) AS INTEGER) AS suggested_pack,
       count(*) AS lines_evaluated,
       count(*) FILTER (WHERE u.quantity % u.pack <> 0) AS lines_breaking_now,
       count(*) FILTER (WHERE u.quantity % s.k <> 0) AS lines_breaking_suggested,
       CAST(sum(u.quantity % u.pack) AS DECIMAL(28, 3)) AS loose_pieces_now,
       CAST(sum(u.quantity % s.k) AS DECIMAL(28, 3)) AS loose_pieces_suggested,
       count(*) FILTER (WHERE u.quantity % u.pack <> 0) - count(*) FILTER (WHERE u.quantity % s.k <> 0) AS lines_saved
FROM universe u JOIN suggested s USING (material_id)
GROUP BY u.material_id
