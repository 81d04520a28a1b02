WITH counted AS (
    SELECT video_sk, tag, count(*) OVER (PARTITION BY tag) AS uses FROM video_tags
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos, a.uses AS videos_a, b.uses AS videos_b,
    count(*) * (SELECT count(DISTINCT video_sk) FROM video_tags) / (a.uses * b.uses) AS lift
FROM counted a JOIN counted b ON a.video_sk = b.video_sk AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses
HAVING count(*) >= 3
