"""Models trained on order history: risks, prices, delays, volumes and segments."""
