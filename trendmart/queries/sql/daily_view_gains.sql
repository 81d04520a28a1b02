SELECT f.video_sk, f.trending_date, f.views, (f.trending_date - p.trending_date)::INT AS gap_days,
    f.views - p.views AS views_gain, f.likes - p.likes AS likes_gain, views_gain / gap_days AS views_per_day
FROM stored_views f ASOF LEFT JOIN stored_views p ON p.video_sk = f.video_sk AND p.trending_date < f.trending_date
