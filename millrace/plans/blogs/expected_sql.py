"""DuckDB reference SQL for the expected results of the blog queries."""

BLOG_POST_JOB = """
SELECT *, hits::BIGINT * 2 AS double_hits, hits > 10000 AS big_hitter,
       first_name || last_name || post_id AS authors_id
FROM blog_posts ORDER BY post_id DESC
"""

BLOG_CAMPAIGN_SETS = """
SELECT post_id, list_sort(list_distinct(campaigns)) AS campaign_set, len(campaign_set)::INT AS n_campaigns,
       CASE WHEN n_campaigns = 0 THEN '' ELSE array_to_string(campaign_set, '|') END AS campaign_text,
       list_contains(campaign_set, 'newsletter') AS in_newsletter
FROM blog_posts
"""

BLOG_SCHEMA_CHECK = """
SELECT post_id,
       CASE WHEN regexp_full_match(published, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND published NOT LIKE '%/0000'
            THEN try_strptime(published, '%m/%d/%Y')::DATE END AS published_on,
       concat_ws(',', if(first_name IS NULL, 'first_name', NULL), if(last_name IS NULL, 'last_name', NULL),
                 if(published_on IS NULL, 'published_on', NULL), if(hits IS NULL, 'hits', NULL)) AS missing_fields,
       missing_fields = '' AS is_valid
FROM blog_posts
"""

CUBE_ROW_FUNCTION = """
SELECT post_id, hits, try_cast(hits::HUGEINT * hits * hits AS BIGINT) AS hits_cubed FROM blog_posts
"""

MEAN_AGE_BY_NAME = "SELECT first_name, count(age) AS n_ages, avg(age) AS avg_age FROM authors GROUP BY ALL"

AUTHOR_STATE_HITS = """
SELECT state_code, count(*) AS n_posts, count(*) FILTER (hits > 10000) AS n_big_hitters, sum(hits)::BIGINT AS total_hits
FROM blog_posts JOIN (SELECT DISTINCT first_name, last_name, state_code FROM authors) USING (first_name, last_name)
GROUP BY state_code
"""

CAMPAIGN_TOP_AUTHORS = """
SELECT campaign, first_name, last_name, count(*) AS n_posts, sum(hits)::BIGINT AS total_hits,
       dense_rank() OVER (PARTITION BY campaign ORDER BY sum(hits) DESC)::INT AS hits_rank
FROM (SELECT *, unnest(list_distinct(campaigns)) AS campaign FROM blog_posts)
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND hits IS NOT NULL
GROUP BY campaign, first_name, last_name
QUALIFY hits_rank <= 3
"""

CAMPAIGN_INLINE_LOOKUP = """
WITH channels (channel, members) AS (
    VALUES ('social', ['microblog', 'forum', 'jobsite']),
           ('media', ['podcast', 'video', 'webinar']),
           ('direct', ['newsletter', 'webinar'])
)
SELECT channel, count(post_id) AS n_posts, coalesce(sum(hits), 0)::BIGINT AS total_hits
FROM channels LEFT JOIN blog_posts ON list_has_any(campaigns, members)
GROUP BY ALL
"""
