"""Marketing analytics for traffic, promotions and subsidies: funnels, buyers, best sellers and budgets."""
