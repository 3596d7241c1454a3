SELECT * FROM preferences WHERE prefer_type IN ('video_interest', 'ip_interest')
