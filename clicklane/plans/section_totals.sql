-- Actions in each section of one site over a range of days.
-- Values: site, first_bucket and last_bucket (both included).
SELECT url_level2,
       activity,
       sum(activity_count) AS activity_count,
       count(DISTINCT time_bucket) AS days
FROM activity_counts
WHERE url_level1 = :site
  AND time_bucket BETWEEN :first_bucket AND :last_bucket
GROUP BY url_level2, activity
