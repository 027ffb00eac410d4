-- The test error of the baseline and of the tuned model after each stage.
-- uses: movie_effect_model, splits_of_train as frozen_on, tuned_residuals
SELECT 1 AS model, 'Movie Effect Model' AS method, 0::DOUBLE AS reg, count(*) AS n,
       sqrt(avg(error ^ 2)) AS rmse
FROM movie_effect_model
UNION ALL
SELECT stage_no + 1,
       array_to_string(['Movie', 'User', 'Genres', 'Age'][1:stage_no], ' + ')
           || ' Effect Model Regularized',
       min(curve[1].reg), count(*), sqrt(avg(e ^ 2))
FROM tuned_residuals
WHERE split = 'test'
GROUP BY stage_no
