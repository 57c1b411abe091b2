"""Revenue, pricing, market basket and reseller analytics on the order feed."""
