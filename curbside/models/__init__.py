"""Models of trip duration, tariff and demand: features, splits, training, scoring and evaluation."""
