-- Hourly distinct queries and users.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH q AS (SELECT DISTINCT query_id, user_id, asked_at FROM search_queries)
SELECT to_timestamp(floor(epoch(asked_at))::BIGINT // 3600 * 3600) AS hour, count(*) AS n_queries, count(DISTINCT user_id) AS n_users FROM q GROUP BY 1
