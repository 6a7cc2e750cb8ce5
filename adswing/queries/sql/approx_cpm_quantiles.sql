-- The number of priced rows per campaign and period, without the estimated quantiles.
-- uses: sorted_publisher_prices
SELECT campaign_name, period_tag, len(prices) AS fact_rows FROM sorted_publisher_prices
