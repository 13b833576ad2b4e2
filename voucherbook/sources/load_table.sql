SELECT * FROM traffic_daily
