SELECT job_id, posting_type, posting_key FROM clean
