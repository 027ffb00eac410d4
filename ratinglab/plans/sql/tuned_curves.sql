-- The points of the four error curves.
-- uses: tuned_residuals
SELECT ['movie', 'user', 'genre', 'age'][stage_no] AS stage, point.reg, point.rmse,
       point.reg = curve[1].reg AS best
FROM (SELECT *, unnest(curve) AS point FROM (SELECT DISTINCT stage_no, curve FROM tuned_residuals))
