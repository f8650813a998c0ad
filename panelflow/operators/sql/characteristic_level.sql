-- Greatest value of characteristic RG_NIVELRG (class 001) per material, with its text.
WITH entries AS (
    SELECT material_id, unnest(characteristics) AS c FROM material
), chosen AS (
    SELECT material_id, c.code, c.code_text FROM entries
    WHERE c.characteristic = 'RG_NIVELRG' AND c.class_type = '001'
), best AS (
    SELECT material_id, max(code) AS code FROM chosen GROUP BY material_id
)
SELECT b.material_id, b.code,
       coalesce((SELECT max(code_text) FROM chosen c WHERE c.material_id = b.material_id AND c.code = b.code), b.code) AS text
FROM best b
