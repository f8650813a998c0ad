-- Unit volume in m3 and unit weights in kg by the lenient unit rules.
SELECT material_id,
       coalesce(CAST(volume AS DOUBLE) * CASE volume_unit WHEN 'CDM' THEN 0.001
                                                          WHEN 'CM3' THEN 0.000001
                                                          ELSE 1.0 END, 0.0) AS unit_m3,
       CAST(gross_weight AS DOUBLE) * CASE weight_unit WHEN 'KG' THEN 1.0 WHEN 'G' THEN 0.001
                                                       WHEN 'TO' THEN 1000.0 WHEN 'TON' THEN 1000.0 END
           AS unit_gross_kg,
       CAST(net_weight AS DOUBLE) * CASE weight_unit WHEN 'KG' THEN 1.0 WHEN 'G' THEN 0.001
                                                     WHEN 'TO' THEN 1000.0 WHEN 'TON' THEN 1000.0 END
           AS unit_net_kg
FROM material
