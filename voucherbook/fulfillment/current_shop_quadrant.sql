SELECT shop_id, quadrant FROM ${rolling_shop_quadrant} QUALIFY dt = max(dt) OVER ()
