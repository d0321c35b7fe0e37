-- Completed revenue of the fact and of the customer dimension per run date, and the causes of their difference.
WITH o AS (SELECT run_date, user_id, CASE WHEN upper(order_status) = 'COMPLETED' THEN order_amount END AS amount FROM order_snapshots),
u AS (SELECT run_date, user_id FROM user_snapshots),
both_dates AS (SELECT run_date FROM o INTERSECT SELECT run_date FROM u),
fact AS (
    SELECT run_date, coalesce(sum(amount), 0) AS fact_revenue, coalesce(sum(amount) FILTER (user_id IS NULL), 0) AS no_buyer_revenue,
           coalesce(sum(amount) FILTER (user_id IS NOT NULL AND (run_date, user_id) NOT IN (SELECT (run_date, user_id) FROM u WHERE user_id IS NOT NULL)), 0)
               AS unknown_buyer_revenue
    FROM o GROUP BY 1
),
spend AS (SELECT run_date, user_id, sum(amount) AS spend FROM o WHERE user_id IS NOT NULL GROUP BY 1, 2),
dim AS (SELECT run_date, coalesce(sum(spend), 0) AS dimension_spend FROM u LEFT JOIN spend USING (run_date, user_id) GROUP BY 1),
again AS (
    SELECT run_date, coalesce(sum(spend * (n - 1)), 0) AS repeated_user_spend
    FROM (SELECT run_date, user_id, count(*) AS n FROM u GROUP BY 1, 2) LEFT JOIN spend USING (run_date, user_id) GROUP BY 1
)
SELECT run_date, fact_revenue, dimension_spend, no_buyer_revenue, unknown_buyer_revenue, repeated_user_spend
FROM both_dates JOIN fact USING (run_date) JOIN dim USING (run_date) JOIN again USING (run_date)
