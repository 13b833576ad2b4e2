"""Order pricing and lifecycle: promotions, subsidy caps, prices and outcome columns."""
