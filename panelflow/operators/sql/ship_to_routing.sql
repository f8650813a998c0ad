-- Per in-scope order and header ship-to entry: customer, region, zone, centre and truck.
WITH scoped AS (
    SELECT * FROM order_header
    WHERE order_type = 'ZPN' AND sales_org = 'CL11'
      AND created >= DATE '2026-01-01' AND created < DATE '2026-06-15'
      AND (guarantee_date IS NULL OR guarantee_date <> created)
), ship AS (
    SELECT order_id,
           list_transform(list_filter(partners, lambda p: p.line_no = '000000' AND p.role = 'WE'),
                          lambda p: p.customer_id) AS ids
    FROM scoped
), exploded AS (
    SELECT order_id, unnest(ids) AS ship_to FROM ship WHERE len(ids) > 0
    UNION ALL
    SELECT order_id, NULL FROM ship WHERE len(ids) = 0
), zoned AS (
    SELECT e.order_id, e.ship_to, c.name AS ship_to_name, c.region,
           CASE WHEN c.region IN ('13', 'SA') THEN 'Zona Metropolitana'
                WHEN c.region IN ('05', '06', '18') THEN 'Zona Centro Norte'
                WHEN c.region IN ('03', '04') THEN 'Zona Norte Chico'
                WHEN c.region IN ('01', '02', '15', '17') THEN 'Zona Norte Grande'
                WHEN c.region IN ('07', '08', '19', '20', '21') THEN 'Zona Centro Sur'
                WHEN c.region IN ('09', '10', '14', '22', '23') THEN 'Zona Sur'
                WHEN c.region IN ('11', '12', '16', '24') THEN 'Zona Austral'
                ELSE 'Región No Configurada' END AS zone
    FROM exploded e LEFT JOIN customer_master c ON c.customer_id = e.ship_to
)
SELECT order_id, ship_to, ship_to_name, region, zone,
       CASE WHEN zone IN ('Zona Metropolitana', 'Zona Centro Norte') THEN 'TCDS'
            WHEN zone <> 'Región No Configurada' THEN 'TCDC_TCD4' END AS centre,
       CASE WHEN zone IN ('Zona Metropolitana', 'Zona Centro Norte') THEN '21'
            WHEN zone <> 'Región No Configurada' THEN '20' END AS truck_class,
       CASE WHEN zone IN ('Zona Metropolitana', 'Zona Centro Norte') THEN 17
            WHEN zone <> 'Región No Configurada' THEN 44 END AS max_m3,
       CASE WHEN zone IN ('Zona Metropolitana', 'Zona Centro Norte') THEN 16000
            WHEN zone <> 'Región No Configurada' THEN 28000 END AS max_kg
FROM zoned
