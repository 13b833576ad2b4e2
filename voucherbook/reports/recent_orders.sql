SELECT * FROM voucher_order WHERE (SELECT max(pay_time)::DATE FROM voucher_order) - pay_time::DATE < 30
