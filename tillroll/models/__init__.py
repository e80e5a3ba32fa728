"""Models trained on sales data: customer predictions, clusters, demand forecasts and effect estimates."""
