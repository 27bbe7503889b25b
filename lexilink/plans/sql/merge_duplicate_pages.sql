-- Saved rows merged per title.
-- Reference result in DuckDB SQL over the tables registered as views.
SELECT title, list_sort(flatten(list(links))) AS links, count(*) AS n_rows FROM rank_state GROUP BY title
