"""DataFrame operators: grid, density, transactions, deliveries, lines, readings, ranking, sketches, regions, smoothing, clustering."""
