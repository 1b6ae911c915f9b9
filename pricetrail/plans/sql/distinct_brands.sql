SELECT DISTINCT brand FROM price_observations
