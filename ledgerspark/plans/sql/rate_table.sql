SELECT currency, first(rate_to_usd ORDER BY line_no DESC) AS rate_to_usd FROM exchange_rates GROUP BY currency
