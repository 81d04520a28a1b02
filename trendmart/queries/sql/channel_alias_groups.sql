WITH RECURSIVE sightings AS (
    SELECT DISTINCT video_id, channel_title FROM staged_rows WHERE channel_title IS NOT NULL
),
links AS (
    SELECT DISTINCT a.channel_title AS here, b.channel_title AS there
    FROM sightings a JOIN sightings b USING (video_id)
    WHERE length(video_id) = 11
),
reach(channel_title, other) AS (
    SELECT DISTINCT channel_title, channel_title FROM sightings
    UNION
    SELECT channel_title, there FROM reach JOIN links ON here = other
)
SELECT channel_title, min(other) AS group_title, count(*) AS group_size FROM reach GROUP BY channel_title
