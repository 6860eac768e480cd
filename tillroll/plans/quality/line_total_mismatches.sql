SELECT *, round(vl_total - qtde * vl_unit, 5) AS gap
FROM purchases
WHERE isfinite(qtde) AND isfinite(vl_unit) AND isfinite(vl_total) AND abs(gap) > 0.01
