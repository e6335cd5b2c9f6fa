WITH kits AS (
    SELECT s.*, at_site AND location_id = 370 AS here, state = 'COMPLETE' AS whole
    FROM ${described_stock} AS s JOIN ${kit_completeness} ON kit_stock_id = id
)
SELECT kit_product_number,
       count(DISTINCT kit_serial_number) AS watched,
       count(DISTINCT serial_number) AS stocked,
       count(DISTINCT serial_number) FILTER (here) AS on_site,
       count(DISTINCT serial_number) FILTER (here AND whole) AS complete,
       count(DISTINCT serial_number) FILTER (here AND whole AND label <> 'New Kit Assembly-0-0') AS put_away
FROM ${merged_watchlist}
LEFT JOIN kits ON product_number = kit_product_number AND serial_number = kit_serial_number
GROUP BY kit_product_number
