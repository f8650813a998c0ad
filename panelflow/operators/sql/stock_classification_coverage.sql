-- Join coverage of one material type: classified, with logistics stock, both, leading zeros.
WITH universe AS (
    SELECT material_id, regexp_replace(trim(material_id), '^0+', '') AS material_key
    FROM material WHERE material_type = 'Z903'
), classified AS (
    SELECT DISTINCT regexp_replace(trim(material_id), '^0+', '') AS material_key FROM material_class
), stocked AS (
    SELECT material_id FROM stock
    GROUP BY material_id
    HAVING coalesce(sum(CASE WHEN (plant IN ('TCDS', 'TCDC', 'TCD4') AND location NOT IN ('V111', 'V112'))
                               OR (plant = 'TCP7' AND location IN ('V001', 'V004'))
                             THEN quantity END), 0) > 0
), flags AS (
    SELECT u.material_id, c.material_key IS NOT NULL AS is_classified, s.material_id IS NOT NULL AS has_stock
    FROM universe u
    LEFT JOIN classified c USING (material_key)
    LEFT JOIN stocked s USING (material_id)
)
SELECT count(*) AS materials,
       count(*) FILTER (WHERE is_classified) AS classified,
       count(*) FILTER (WHERE has_stock) AS with_stock,
       count(*) FILTER (WHERE is_classified AND has_stock) AS with_stock_classified,
       count(*) FILTER (WHERE starts_with(material_id, '0')) AS leading_zero_keys
FROM flags
