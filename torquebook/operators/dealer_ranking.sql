SELECT dealer_id, count(*) AS transactions, sum(dealer_revenue_usd) AS total_dealer_revenue,
    CAST(round(CAST(sum(dealer_margin_pct) * 100 AS DOUBLE) / count(*) + 1e-10, 2) AS DOUBLE) AS avg_margin_pct,
    round(100 * CAST(sum(dealer_revenue_usd) AS DOUBLE) / nullif(sum(sale_price_usd), 0) + 1e-10, 2) AS effective_margin_pct,
    rank() OVER (ORDER BY sum(dealer_revenue_usd) DESC) AS profit_rank
FROM ev_sales JOIN sale_parties USING (transaction_id)
WHERE dealer_id IS NOT NULL
GROUP BY dealer_id
