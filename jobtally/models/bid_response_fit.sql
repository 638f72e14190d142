WITH points AS (
    SELECT publisher_id, ln(sum(spend_hour) / sum(clicks)) AS x, ln(sum(clicks)) AS y
    FROM dated_facts
    GROUP BY publisher_id, job_id, dates, hours
    HAVING sum(clicks) > 0 AND sum(spend_hour) > 0
), lines AS (
    SELECT publisher_id, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY ALL
    HAVING count(*) >= 10 AND var_pop(x) >= 1e-9
)
SELECT publisher_id, count(*) AS points, elasticity, intercept,
    sqrt(avg((y - intercept - elasticity * x) ** 2)) AS rmse
FROM points LEFT JOIN lines USING (publisher_id)
GROUP BY ALL
