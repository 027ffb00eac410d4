-- Volume, users and mean rating by UTC month.
-- uses: usable_ratings
WITH dated AS (
    SELECT user_id, rating, strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month,
           ts = min(ts) OVER (PARTITION BY user_id) AS is_first
    FROM usable_ratings
    WHERE ts IS NOT NULL)
SELECT month, count(*) AS n, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (is_first) AS n_new_users, avg(rating) AS mean_rating,
       sum(sum(rating)) OVER (ORDER BY month) / sum(count(*)) OVER (ORDER BY month) AS running_mean
FROM dated
GROUP BY month
