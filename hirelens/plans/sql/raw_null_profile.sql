WITH m AS (
  SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE job_id IS NULL OR job_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS job_id,
       count(*) FILTER (WHERE agency IS NULL OR agency IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS agency,
       count(*) FILTER (WHERE posting_type IS NULL OR posting_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS posting_type,
       count(*) FILTER (WHERE number_of_positions IS NULL OR number_of_positions IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS number_of_positions,
       count(*) FILTER (WHERE business_title IS NULL OR business_title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS business_title,
       count(*) FILTER (WHERE civil_service_title IS NULL OR civil_service_title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS civil_service_title,
       count(*) FILTER (WHERE title_classification IS NULL OR title_classification IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS title_classification,
       count(*) FILTER (WHERE title_code_no IS NULL OR title_code_no IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS title_code_no,
       count(*) FILTER (WHERE level IS NULL OR level IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS level,
       count(*) FILTER (WHERE job_category IS NULL OR job_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS job_category,
       count(*) FILTER (WHERE full_time_part_time_indicator IS NULL OR full_time_part_time_indicator IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS full_time_part_time_indicator,
       count(*) FILTER (WHERE career_level IS NULL OR career_level IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS career_level,
       count(*) FILTER (WHERE salary_range_from IS NULL OR salary_range_from IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS salary_range_from,
       count(*) FILTER (WHERE salary_range_to IS NULL OR salary_range_to IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS salary_range_to,
       count(*) FILTER (WHERE salary_frequency IS NULL OR salary_frequency IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS salary_frequency,
       count(*) FILTER (WHERE work_location IS NULL OR work_location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS work_location,
       count(*) FILTER (WHERE division_work_unit IS NULL OR division_work_unit IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS division_work_unit,
       count(*) FILTER (WHERE job_description IS NULL OR job_description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS job_description,
       count(*) FILTER (WHERE preferred_skills IS NULL OR preferred_skills IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS preferred_skills,
       count(*) FILTER (WHERE residency_requirement IS NULL OR residency_requirement IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS residency_requirement,
       count(*) FILTER (WHERE posting_date IS NULL OR posting_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS posting_date,
       count(*) FILTER (WHERE post_until IS NULL OR post_until IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS post_until,
       count(*) FILTER (WHERE posting_updated IS NULL OR posting_updated IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS posting_updated,
       count(*) FILTER (WHERE process_date IS NULL OR process_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS process_date
  FROM posting_raw
),
u AS (UNPIVOT m ON job_id, agency, posting_type, number_of_positions, business_title, civil_service_title, title_classification, title_code_no, level, job_category, full_time_part_time_indicator, career_level, salary_range_from, salary_range_to, salary_frequency, work_location, division_work_unit, job_description, preferred_skills, residency_requirement, posting_date, post_until, posting_updated, process_date INTO NAME column_name VALUE missing)
SELECT column_name, CAST(missing AS BIGINT) AS missing,
       CAST(round(CAST(CAST(100.0 * missing / nullif(n_rows, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct
FROM u ORDER BY missing DESC, column_name LIMIT 15
