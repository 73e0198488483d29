-- uses: history
-- The normal equations, solved by Cramer's rule.
WITH moments AS (
    SELECT avg(t) AS mt, avg(h) AS mh, avg(w) AS mw, avg(y) AS my,
           var_pop(t) AS tt, var_pop(h) AS hh, var_pop(w) AS ww,
           covar_pop(t, h) AS th, covar_pop(t, w) AS tw, covar_pop(h, w) AS hw,
           covar_pop(t, y) AS ty, covar_pop(h, y) AS hy, covar_pop(w, y) AS wy
    FROM (SELECT temperatura AS t, humedad AS h, viento_velocidad AS w, sensacion_termica AS y
          FROM history)
    WHERE COLUMNS(*) IS NOT NULL),
model AS (
    SELECT *, tt * (hh * ww - hw * hw) - th * (th * ww - hw * tw) + tw * (th * hw - hh * tw) AS det,
           ty * (hh * ww - hw * hw) - th * (hy * ww - hw * wy) + tw * (hy * hw - hh * wy) AS det_t,
           tt * (hy * ww - hw * wy) - ty * (th * ww - hw * tw) + tw * (th * wy - hy * tw) AS det_h,
           tt * (hh * wy - hy * hw) - th * (th * wy - hy * tw) + ty * (th * hw - hh * tw) AS det_w
    FROM moments)
SELECT obs_id, ciudad,
       my + (det_t * (temperatura - mt) + det_h * (humedad - mh) + det_w * (viento_velocidad - mw)) / det
           AS sensacion_termica_estimada
FROM monitor_log LEFT JOIN model ON det > 1e-12 * tt * hh * ww
