-- Orders snapshots of 2026-08-04 to 2026-08-10, labelled by run date.
SELECT * FROM order_snapshots WHERE run_date BETWEEN DATE '2026-08-04' AND DATE '2026-08-10'
