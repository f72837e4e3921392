-- uses: baseline_residuals
SELECT predictor, count(*) AS line_count, avg(residual * residual) AS mse, sqrt(mse) AS rmse,
    avg(abs(residual)) AS mae, avg(abs(residual) / qty) AS mape,
    1 - mse / nullif(var_pop(qty), 0) AS r2
FROM (SELECT *, qty - group_units / group_lines AS residual FROM baseline_residuals)
GROUP BY predictor
