SELECT l.country_code, count(*) AS listings, count(*) FILTER (l.country_code != w.country_code) AS lost,
    lost / listings AS lost_share
FROM (SELECT DISTINCT video_id, day, country_code FROM measured) l JOIN winners w USING (video_id, day)
GROUP BY l.country_code
