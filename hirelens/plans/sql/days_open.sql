SELECT posting_key, posting_date, coalesce(post_until, process_date) AS end_date, days_open FROM clean
