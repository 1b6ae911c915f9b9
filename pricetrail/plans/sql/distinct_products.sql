SELECT DISTINCT product FROM price_observations
