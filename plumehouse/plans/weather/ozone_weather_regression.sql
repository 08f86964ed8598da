-- The normal equations of temperature (t), wind (w), humidity (h) and ozone (o), solved by Cramer's rule.
-- uses: site_hour_wide
WITH moments AS (
    SELECT state_code, county_code, site_num, count(*) AS hours,
           avg(t) AS mean_t, avg(w) AS mean_w, avg(h) AS mean_h, avg(o) AS mean_o,
           var_pop(t) AS tt, var_pop(w) AS ww, var_pop(h) AS hh, var_pop(o) AS oo,
           covar_pop(t, w) AS tw, covar_pop(t, h) AS th, covar_pop(w, h) AS wh,
           covar_pop(o, t) AS ot, covar_pop(o, w) AS ow, covar_pop(o, h) AS oh
    FROM (SELECT *, temperature AS t, wind_speed AS w, humidity AS h, ozone AS o FROM site_hour_wide)
    WHERE t + w + h + o IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 48
), solved AS (
    SELECT *, tt * (ww * hh - wh * wh) - tw * (tw * hh - wh * th) + th * (tw * wh - ww * th) AS determinant,
           if(least(tt, ww, hh) > 1e-20 AND determinant > 1e-11 * tt * ww * hh, determinant, NULL) AS divisor,
           (ot * (ww * hh - wh * wh) - tw * (ow * hh - wh * oh) + th * (ow * wh - ww * oh)) / divisor AS per_t,
           (tt * (ow * hh - wh * oh) - ot * (tw * hh - wh * th) + th * (tw * oh - ow * th)) / divisor AS per_w,
           (tt * (ww * oh - ow * wh) - tw * (tw * oh - ow * th) + ot * (tw * wh - ww * th)) / divisor AS per_h
    FROM moments
)
SELECT state_code, county_code, site_num, hours, mean_o - per_t * mean_t - per_w * mean_w - per_h * mean_h AS intercept,
       per_t AS temperature_slope, per_w AS wind_slope, per_h AS humidity_slope,
       sqrt(abs(oo - per_t * ot - per_w * ow - per_h * oh)) AS rmse
FROM solved
