SELECT layer, prd_id, prd_nm, prd_cost FROM layered_products WHERE coalesce(prd_cost, -1) < 0
