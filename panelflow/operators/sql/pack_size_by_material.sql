-- Greatest numerator among the pack unit entries of each material that has one.
SELECT material_id, max(u.numerator) AS pack_size
FROM (SELECT material_id, unnest(units) AS u FROM material)
WHERE u.unit = 'PAK'
GROUP BY material_id
