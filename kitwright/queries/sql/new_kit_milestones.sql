WITH timed AS (
    SELECT *, greatest(changed_at, TIMESTAMP '2024-01-31') AS since,
           lead(since, 1, TIMESTAMP 'infinity') OVER (PARTITION BY stock_id ORDER BY version) AS until
    FROM ${stock_versions}
),
spans AS (FROM timed WHERE op <> 'D' AND since < until),
contents AS (FROM spans WHERE stock_type = 2 AND container_type = 2 AND quantity_available > 0),
-- Nothing changes for a kit but when its own row does, or one that lies or lay in it.
moments AS (
    SELECT stock_id, since AS moment FROM spans UNION SELECT container_id, unnest([since, until]) FROM contents
),
kits AS (
    SELECT stock_id, moment, product_id, product_number AS kit_product_number, serial_number AS kit_serial_number,
           location_type = 1 AND spans.location_id = 370 AS here, label <> 'New Kit Assembly-0-0' AS shelved
    FROM spans JOIN moments USING (stock_id)
    JOIN product ON product.id = product_id
    JOIN product_serial ON product_serial.id = serial_id
    LEFT JOIN ${labelled_bins} AS bin ON bin.id = if(container_type = 1, container_id, NULL)
    WHERE stock_type IN (3, 4) AND inventory_type = 3 AND since <= moment AND moment < until
),
lines AS (
    SELECT kits.stock_id, moment,
           coalesce(sum(quantity_available) FILTER (since <= moment AND moment < until), 0) >= required_quantity AS met
    FROM kits JOIN ${requirements} ON kit_product_id = kits.product_id
    LEFT JOIN contents ON container_id = kits.stock_id AND contents.product_id = component_product_id
    GROUP BY kits.stock_id, moment, component_product_id, required_quantity
),
reached AS (
    SELECT kit_product_number, kit_serial_number, min(moment) AS stocked_at, min(moment) FILTER (here) AS on_site_at,
           min(moment) FILTER (here AND whole) AS complete_at,
           min(moment) FILTER (here AND whole AND shelved) AS put_away_at
    FROM kits
    LEFT JOIN (SELECT stock_id, moment, bool_and(met) AS whole FROM lines GROUP BY ALL) USING (stock_id, moment)
    GROUP BY ALL
)
SELECT kit_product_number, kit_serial_number, first_written_at AS announced_at,
       stocked_at, on_site_at, complete_at, put_away_at,
       CASE WHEN put_away_at > TIMESTAMP '2024-01-31'
            THEN floor((epoch_us(put_away_at) - epoch_us(announced_at)) / 1e6)::BIGINT END AS lead_seconds
FROM ${stream_manifest_watchlist} LEFT JOIN reached USING (kit_product_number, kit_serial_number)
