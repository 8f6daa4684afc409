SELECT job_id, number_of_positions, salary_range_from, salary_range_to FROM std
