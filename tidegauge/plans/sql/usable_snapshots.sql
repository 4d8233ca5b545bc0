-- The snapshot responses that have a time and twelve measures, flattened.
WITH picked AS (
    SELECT payload_id, body ->> '$.status.timestamp' AS stamp,
           json_extract(body, [
               '$.data.eth_dominance', '$.data.btc_dominance',
               '$.data.defi_volume_24h', '$.data.defi_market_cap',
               '$.data.stablecoin_volume_24h', '$.data.stablecoin_market_cap',
               '$.data.derivatives_volume_24h',
               '$.data.quote.USD.total_market_cap', '$.data.quote.USD.total_volume_24h',
               '$.data.quote.USD.altcoin_volume_24h', '$.data.quote.USD.altcoin_market_cap',
               '$.data.quote.USD.defi_market_cap']) AS found
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM snapshot_payloads WHERE http_status = 200)
), typed AS (
    SELECT payload_id, found,
           if(regexp_matches(stamp, ':\d\d(\.\d+)?[+-]\d\d'),
              timezone('UTC', TRY_CAST(stamp AS TIMESTAMPTZ)), TRY_CAST(stamp AS TIMESTAMP))::DATE AS day,
           list_transform(found, lambda v: TRY_CAST(v AS DOUBLE)) AS m
    FROM picked
)
SELECT payload_id, day AS status_timestamp,
       m[1] AS data_eth_dominance, m[2] AS data_btc_dominance,
       m[3] AS data_defi_volume_24h, m[4] AS data_defi_market_cap,
       m[5] AS data_stablecoin_volume_24h, m[6] AS data_stablecoin_market_cap,
       m[7] AS data_derivatives_volume_24h,
       m[8] AS data_quote_usd_total_market_cap, m[9] AS data_quote_usd_total_volume_24h,
       m[10] AS data_quote_usd_altcoin_volume_24h, m[11] AS data_quote_usd_altcoin_market_cap,
       m[12] AS data_quote_usd_defi_market_cap
FROM typed
WHERE day IS NOT NULL
  AND len(list_filter(found, lambda v: json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) = 12
