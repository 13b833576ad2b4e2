SELECT shop_id, sum(COLUMNS('^(.*(gmv|amount|commission|fee))$$')) AS "\1_30d"
FROM (SELECT * FROM ${settlement_ledger} QUALIFY max(stat_date) OVER () - stat_date < 30)
GROUP BY shop_id
