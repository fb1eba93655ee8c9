SELECT video_id, ts_data_update, video_text,
       regexp_replace(video_text, '\r\n|\.{3}|[<>()/"=\\\-\p{C}\x{2028}\x{2029}]', ' ', 'g') AS video_text_clean
FROM videos
