"""Shop analytics for account managers: daily reviews, trends, peer comparisons and sales leads."""
