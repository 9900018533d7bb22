SELECT dimension, count(*) AS members,
       CASE WHEN sum(sales) != 0 THEN least(count(*) FILTER (cum_share <= 0.8) + 1, count(*)) END
           AS head_members,
       count(*) - head_members AS tail_members,
       sum(share) FILTER (place = 1) AS top1_share, sum(share) FILTER (place <= 10) AS top10_share
FROM members GROUP BY dimension
