-- Missing, parsed and unparsed values per date column of the export table.
WITH v AS (
    SELECT 'voyage_start' AS column_name, voyage_start AS value FROM export_line
    UNION ALL SELECT 'window_start', window_start FROM export_line
    UNION ALL SELECT 'committed', committed FROM export_line
), classified AS (
    SELECT column_name,
           value IS NULL OR trim(value) = '' AS missing,
           (regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
               AND try_strptime(substr(value, 1, 10), '%Y-%m-%d') IS NOT NULL)
           OR (regexp_full_match(value, '[0-9]{8}') AND try_strptime(value, '%Y%m%d') IS NOT NULL) AS parsed
    FROM v
)
SELECT column_name, count(*) AS rows,
       count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE coalesce(parsed, false)) AS parsed,
       count(*) - count(*) FILTER (WHERE missing) - count(*) FILTER (WHERE coalesce(parsed, false)) AS unparsed
FROM classified
GROUP BY column_name
