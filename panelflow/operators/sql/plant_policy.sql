-- Stocking policy and ABC class of each material at plant TCDS, from its first entry for the plant.
SELECT material_id, p.stock_policy, p.abc_class
FROM (SELECT material_id, list_filter(plants, lambda p: p.plant = 'TCDS')[1] AS p FROM material)
WHERE p IS NOT NULL
