-- include: stock_from_events
