-- One entry per exporter; rows without a tax id go to the id that most rows of their name carry.
WITH rows AS (
    SELECT party, nullif(regexp_replace(trim(tax_id), '\.0$', ''), '') AS own_id,
           nullif(regexp_replace(upper(party), '[^\p{L}\p{Nd}]', '', 'g'), '') AS name_key,
           CASE WHEN regexp_full_match(trim(fob_usd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(fob_usd) AS DOUBLE) END AS fob
    FROM customs_line
), elected AS (
    SELECT name_key, own_id AS named_id
    FROM rows WHERE own_id IS NOT NULL AND name_key IS NOT NULL
    GROUP BY name_key, own_id
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY count(*) DESC, own_id) = 1
), placed AS (
    SELECT r.*, coalesce(r.own_id, e.named_id) AS exporter_id
    FROM rows r LEFT JOIN elected e USING (name_key)
), names AS (
    SELECT exporter_id, party
    FROM placed WHERE party IS NOT NULL
    GROUP BY exporter_id, party
    QUALIFY row_number() OVER (PARTITION BY exporter_id ORDER BY count(*) DESC, party) = 1
)
SELECT p.exporter_id, max(n.party) AS name, count(DISTINCT p.party) AS spellings, count(*) AS rows,
       count(*) FILTER (WHERE p.own_id IS NULL AND p.exporter_id IS NOT NULL) AS recovered_rows,
       coalesce(sum(p.fob), 0.0) AS fob_usd
FROM placed p LEFT JOIN names n ON n.exporter_id IS NOT DISTINCT FROM p.exporter_id
GROUP BY p.exporter_id
