WITH RECURSIVE links AS (
    SELECT a.tag, b.tag AS peer, count(*) / sum(count(*)) OVER (PARTITION BY a.tag) AS portion
    FROM video_tags a JOIN video_tags b ON a.video_sk = b.video_sk AND a.tag != b.tag
    GROUP BY a.tag, b.tag
    HAVING count(*) >= 2
),
scores(iteration, tag, neighbours, score, uniform) AS (
    SELECT 0, tag, count(*), 1 / count(*) OVER (), 1 / count(*) OVER () FROM links GROUP BY tag
    UNION ALL
    SELECT iteration + 1, peer, count(*), 0.15 * uniform + 0.85 * sum(score * portion), uniform
    FROM scores JOIN links USING (tag)
    WHERE iteration < 10
    GROUP BY iteration, peer, uniform
)
SELECT tag, neighbours, score FROM scores WHERE iteration = 10
