WITH {merged}, {ranked:merged}
SELECT video_id, xrank, age_tags, age_days, absolute_rank, rank_status, hashtags FROM ranked_tagged
