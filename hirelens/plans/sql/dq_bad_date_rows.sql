SELECT posting_key, posting_date, post_until FROM clean
WHERE posting_date IS NULL OR (post_until IS NOT NULL AND post_until < posting_date)
