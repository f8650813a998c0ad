-- Units and m3 per material in five location buckets and the logistics total.
WITH dims AS (
    SELECT material_id,
           coalesce(CAST(volume AS DOUBLE) * CASE volume_unit WHEN 'CDM' THEN 0.001
                                                              WHEN 'CM3' THEN 0.000001
                                                              ELSE 1.0 END, 0.0) AS unit_m3
    FROM material
), units AS (
    SELECT material_id,
        coalesce(sum(CASE WHEN plant IN ('TCP1', 'TCP5', 'TCP7') AND starts_with(location, 'PPT')
                          THEN quantity END), 0) AS transfer_units,
        coalesce(sum(CASE WHEN plant IN ('TCP1', 'TCP5', 'TCP7') AND starts_with(location, 'PAP')
                          THEN quantity END), 0) AS operations_units,
        coalesce(sum(CASE WHEN plant = 'TCDS' AND location NOT IN ('V111', 'V112')
                          THEN quantity END), 0) AS tcds_units,
        coalesce(sum(CASE WHEN (plant = 'TCDC' AND location NOT IN ('V111', 'V112'))
                            OR (plant = 'TCP7' AND location IN ('V001', 'V004'))
                          THEN quantity END), 0) AS tcdc_units,
        coalesce(sum(CASE WHEN plant = 'TCD4' AND location NOT IN ('V111', 'V112')
                          THEN quantity END), 0) AS tcd4_units
    FROM stock
    GROUP BY material_id
), m3 AS (
    SELECT u.*, coalesce(d.unit_m3, 0.0) AS um3 FROM units u LEFT JOIN dims d USING (material_id)
)
SELECT material_id,
       CAST(transfer_units AS DECIMAL(28, 3)) AS transfer_units,
       CAST(operations_units AS DECIMAL(28, 3)) AS operations_units,
       CAST(tcds_units AS DECIMAL(28, 3)) AS tcds_units,
       CAST(tcdc_units AS DECIMAL(28, 3)) AS tcdc_units,
       CAST(tcd4_units AS DECIMAL(28, 3)) AS tcd4_units,
       round(CAST(transfer_units AS DOUBLE) * um3, 3) AS transfer_m3,
       round(CAST(operations_units AS DOUBLE) * um3, 3) AS operations_m3,
       round(CAST(tcds_units AS DOUBLE) * um3, 3) AS tcds_m3,
       round(CAST(tcdc_units AS DOUBLE) * um3, 3) AS tcdc_m3,
       round(CAST(tcd4_units AS DOUBLE) * um3, 3) AS tcd4_m3,
       round(round(CAST(tcds_units AS DOUBLE) * um3, 3) + round(CAST(tcdc_units AS DOUBLE) * um3, 3)
             + round(CAST(tcd4_units AS DOUBLE) * um3, 3), 3) AS logistics_m3
FROM m3
