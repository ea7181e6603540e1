"""DuckDB reference queries used in tests to verify the model outputs that can be computed exactly."""

from tillhouse.plans.expected_sql import ORDER_FACT

BASKET_RESPONSE = f"""
    WITH points AS (
        SELECT store_integration_id, discount_depth::DOUBLE AS x, ln(items) AS y FROM ({ORDER_FACT})
        WHERE store_integration_id IS NOT NULL AND items >= 1 AND discount_depth BETWEEN 0 AND 1)
    SELECT store_integration_id, count(*) AS order_count, covar_pop(x, y) / var_pop(x) AS slope,
           avg(y) - slope * avg(x) AS intercept, if(count(DISTINCT y) > 1, corr(x, y) ** 2, NULL) AS r_squared
    FROM points GROUP BY 1 HAVING count(*) >= 10 AND count(DISTINCT x) > 1"""
