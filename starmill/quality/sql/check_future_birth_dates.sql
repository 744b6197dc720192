SELECT layer, bdate, count(*) AS row_count FROM layered_demographics WHERE bdate > DATE '2025-06-01' GROUP BY ALL
