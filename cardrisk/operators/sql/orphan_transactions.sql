SELECT count(*) FILTER (WHERE merchant IS NULL)::BIGINT AS txns_without_merchant FROM card_txn_staged
