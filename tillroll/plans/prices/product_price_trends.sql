-- uses: daily_prices
SELECT store, cd_item, count(*) AS n_days, exp(365 * regr_slope(y, x)) AS yearly_factor,
    exp(regr_intercept(y, x) + regr_slope(y, x) * max(x)) AS fitted_price
FROM (SELECT store, cd_item, day - DATE '1970-01-01' AS x, ln(price) AS y FROM daily_prices)
GROUP BY store, cd_item
HAVING count(*) >= 5 AND max(x) - min(x) >= 90
