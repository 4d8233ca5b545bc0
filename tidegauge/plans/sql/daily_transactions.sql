-- Transactions per chain and day since the start of June.
SELECT series, strftime(timezone('UTC', block_time), '%Y-%m-%d') AS block_date,
       sum(transaction_count)::BIGINT AS total_transactions
FROM chain_blocks
WHERE timestamp_month >= DATE '2025-06-01'
GROUP BY ALL
