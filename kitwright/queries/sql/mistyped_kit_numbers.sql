WITH unknown_numbers AS (
    SELECT kit_product_number, count(DISTINCT kit_serial_number) AS watched_serials,
           upper(regexp_replace(kit_product_number, '[^\p{L}\p{N}]', '', 'g')) AS a
    FROM ${merged_watchlist} ANTI JOIN product ON product_number = kit_product_number
    GROUP BY kit_product_number
),
catalogue AS (
    SELECT DISTINCT product_number, upper(regexp_replace(product_number, '[^\p{L}\p{N}]', '', 'g')) AS b FROM product
),
compared AS (
    SELECT *, list_min([i FOR i IN range(1, greatest(length(a), length(b)) + 1) IF a[i] <> b[i]]) AS place
    FROM unknown_numbers, catalogue
    WHERE abs(length(a) - length(b)) <= 1
),
-- From the first place at which they differ: a character changed, added, dropped, or swapped with the next.
nearest AS (
    SELECT kit_product_number, product_number, (a <> b)::INT AS typos
    FROM compared
    WHERE a = b OR a[place + 1:] IN (b[place + 1:], b[place:]) OR a[place:] = b[place + 1:]
       OR a[place:] = b[place + 1] || b[place] || b[place + 2:]
    QUALIFY typos = min(typos) OVER (PARTITION BY kit_product_number)
)
SELECT kit_product_number, watched_serials,
       first(product_number ORDER BY NOT starts_with(kit_product_number, product_number), product_number) AS suggestion,
       count(product_number) AS look_alikes, typos
FROM unknown_numbers LEFT JOIN nearest USING (kit_product_number)
GROUP BY ALL
