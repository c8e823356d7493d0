-- Every post-export line typed, with non-numeric metric cells flagged as bad.
WITH typed AS (
  SELECT l.export_file, l.row_pos, f.modified, l.post_id, coalesce(trim(l.account_username), '') AS username,
         l.post_type, CAST(try_strptime(l.publish_time, '%m/%d/%Y %H:%M') AS DATE) AS date, l.permalink,
         CASE WHEN (trim(l.views) IS NULL OR trim(l.views) = '' OR trim(l.views) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(trim(l.views) AS DOUBLE)) AS BIGINT) END AS v_views, CASE WHEN (trim(l.reach) IS NULL OR trim(l.reach) = '' OR trim(l.reach) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(trim(l.reach) AS DOUBLE)) AS BIGINT) END AS v_reach, CASE WHEN (trim(l.likes) IS NULL OR trim(l.likes) = '' OR trim(l.likes) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(trim(l.likes) AS DOUBLE)) AS BIGINT) END AS v_likes,
         CASE WHEN (trim(l.shares) IS NULL OR trim(l.shares) = '' OR trim(l.shares) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(trim(l.shares) AS DOUBLE)) AS BIGINT) END AS v_shares, CASE WHEN (trim(l.follows) IS NULL OR trim(l.follows) = '' OR trim(l.follows) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(trim(l.follows) AS DOUBLE)) AS BIGINT) END AS v_follows, CASE WHEN (trim(l.comments) IS NULL OR trim(l.comments) = '' OR trim(l.comments) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(trim(l.comments) AS DOUBLE)) AS BIGINT) END AS v_comments,
         CASE WHEN (trim(l.saves) IS NULL OR trim(l.saves) = '' OR trim(l.saves) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(trim(l.saves) AS DOUBLE)) AS BIGINT) END AS v_saves,
         (NOT (trim(l.views) IS NULL OR trim(l.views) = '' OR trim(l.views) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND TRY_CAST(trunc(TRY_CAST(trim(l.views) AS DOUBLE)) AS BIGINT) IS NULL) OR (NOT (trim(l.reach) IS NULL OR trim(l.reach) = '' OR trim(l.reach) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND TRY_CAST(trunc(TRY_CAST(trim(l.reach) AS DOUBLE)) AS BIGINT) IS NULL) OR (NOT (trim(l.likes) IS NULL OR trim(l.likes) = '' OR trim(l.likes) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND TRY_CAST(trunc(TRY_CAST(trim(l.likes) AS DOUBLE)) AS BIGINT) IS NULL) OR (NOT (trim(l.shares) IS NULL OR trim(l.shares) = '' OR trim(l.shares) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND TRY_CAST(trunc(TRY_CAST(trim(l.shares) AS DOUBLE)) AS BIGINT) IS NULL) OR (NOT (trim(l.follows) IS NULL OR trim(l.follows) = '' OR trim(l.follows) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND TRY_CAST(trunc(TRY_CAST(trim(l.follows) AS DOUBLE)) AS BIGINT) IS NULL)
           OR (NOT (trim(l.comments) IS NULL OR trim(l.comments) = '' OR trim(l.comments) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND TRY_CAST(trunc(TRY_CAST(trim(l.comments) AS DOUBLE)) AS BIGINT) IS NULL) OR (NOT (trim(l.saves) IS NULL OR trim(l.saves) = '' OR trim(l.saves) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND TRY_CAST(trunc(TRY_CAST(trim(l.saves) AS DOUBLE)) AS BIGINT) IS NULL) AS bad
  FROM post_export l LEFT JOIN export_files f ON f.path = l.export_file
),
clean AS (
  SELECT export_file, row_pos, modified, post_id, username, post_type, date, permalink,
         CASE WHEN NOT bad THEN v_views END AS views, CASE WHEN NOT bad THEN v_reach END AS reach,
         CASE WHEN NOT bad THEN v_likes END AS likes, CASE WHEN NOT bad THEN v_shares END AS shares,
         CASE WHEN NOT bad THEN v_follows END AS follows, CASE WHEN NOT bad THEN v_comments END AS comments,
         CASE WHEN NOT bad THEN v_saves END AS saves, bad
  FROM typed
),
good AS (
  SELECT *, CASE WHEN ends_with(export_file, '.csv') THEN 0 WHEN ends_with(export_file, '.xlsx') THEN 1
                 WHEN ends_with(export_file, '.xls') THEN 2 ELSE 3 END AS suffix_rank
  FROM clean WHERE NOT bad AND permalink IS NOT NULL AND permalink <> ''
),
obs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY permalink, modified ORDER BY suffix_rank, export_file, row_pos DESC) AS rn
    FROM good WHERE modified IS NOT NULL) WHERE rn = 1
)
SELECT export_file, row_pos, modified, post_id, username, post_type, date, permalink, views, reach, likes, shares,
       follows, comments, saves, bad
FROM clean
