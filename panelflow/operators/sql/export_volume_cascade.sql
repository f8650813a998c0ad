-- m3 per base unit through the four ordered fallbacks, with the method used.
WITH ratios AS (
    SELECT material_id, volume, volume_unit,
           list_max(list_transform(list_filter(units, lambda u: u.unit = 'M3'),
                    lambda u: CASE WHEN u.numerator <> 0 THEN CAST(u.denominator AS DOUBLE) / CAST(u.numerator AS DOUBLE) END)) AS m3,
           list_max(list_transform(list_filter(units, lambda u: u.unit IN ('DM3', 'CDM', 'L')),
                    lambda u: CASE WHEN u.numerator <> 0 THEN CAST(u.denominator AS DOUBLE) / CAST(u.numerator AS DOUBLE) END)) / 1000.0 AS dm3,
           list_max(list_transform(list_filter(units, lambda u: u.unit = 'CM3'),
                    lambda u: CASE WHEN u.numerator <> 0 THEN CAST(u.denominator AS DOUBLE) / CAST(u.numerator AS DOUBLE) END)) / 1000000.0 AS cm3,
           CASE WHEN volume <> 0 THEN CAST(volume AS DOUBLE) * CASE volume_unit WHEN 'M3' THEN 1.0
                WHEN 'DM3' THEN 0.001 WHEN 'CDM' THEN 0.001 WHEN 'L' THEN 0.001
                WHEN 'CM3' THEN 0.000001 END END AS master
    FROM material
)
SELECT material_id, coalesce(m3, dm3, cm3, master) AS m3_per_base,
       CASE WHEN m3 IS NOT NULL THEN 'MARM_M3' WHEN dm3 IS NOT NULL THEN 'MARM_DM3'
            WHEN cm3 IS NOT NULL THEN 'MARM_CM3' WHEN master IS NOT NULL THEN 'MARA_VOLUM' END AS method
FROM ratios
