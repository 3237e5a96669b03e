SELECT merchant_name, category, staged_rows, first_arrived_at, last_arrived_at, categories_for_name
FROM (SELECT *, count(*) OVER (PARTITION BY merchant_name) AS categories_for_name
      FROM (SELECT replace(merchant, 'fraud_', '') AS merchant_name, category,
                   count(*) AS staged_rows, min(arrived_at) AS first_arrived_at,
                   max(arrived_at) AS last_arrived_at
            FROM card_txn_staged
            WHERE merchant IS NOT NULL AND category IS NOT NULL
            GROUP BY 1, 2))
WHERE categories_for_name > 1
